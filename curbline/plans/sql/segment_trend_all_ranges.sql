-- Trend per centerline id, each all-ranges pair counted in its ticket's year.
WITH ar_t AS (
    SELECT summons_number, street_name, TRY_CAST(NULLIF(regexp_extract(house_number, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS h, CASE WHEN regexp_extract(issue_date, '[^/]*$') IN ('2015', '2016', '2017', '2018', '2019') THEN CAST(regexp_extract(issue_date, '[^/]*$') AS INTEGER) - 2015 END AS slot FROM parking_tickets
), ar_c AS (
    SELECT CAST(physical_id AS VARCHAR) AS physical_id, full_stree, st_name,
           TRY_CAST(NULLIF(regexp_extract(l_low_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS ll, TRY_CAST(NULLIF(regexp_extract(l_high_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS lh, TRY_CAST(NULLIF(regexp_extract(r_low_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS rl, TRY_CAST(NULLIF(regexp_extract(r_high_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS rh
    FROM centerline
), ar AS (
    SELECT t.summons_number, t.slot, c.physical_id
    FROM ar_t t JOIN ar_c c ON (t.street_name = c.full_stree OR t.street_name = c.st_name)
        AND ((t.h % 2 = 1 AND t.h BETWEEN c.ll AND c.lh) OR (t.h % 2 = 0 AND t.h BETWEEN c.rl AND c.rh))
), counts AS (
    SELECT physical_id,
           CAST(count_if(slot = 0) AS BIGINT) AS count_2015,
           CAST(count_if(slot = 1) AS BIGINT) AS count_2016,
           CAST(count_if(slot = 2) AS BIGINT) AS count_2017,
           CAST(count_if(slot = 3) AS BIGINT) AS count_2018,
           CAST(count_if(slot = 4) AS BIGINT) AS count_2019
    FROM ar WHERE slot IS NOT NULL 
    GROUP BY physical_id
), cl_univ AS (SELECT DISTINCT CAST(physical_id AS VARCHAR) AS physical_id FROM centerline), filled AS (
    SELECT coalesce(c.physical_id, u.physical_id) AS physical_id, coalesce(c.count_2015, 0) AS count_2015, coalesce(c.count_2016, 0) AS count_2016, coalesce(c.count_2017, 0) AS count_2017, coalesce(c.count_2018, 0) AS count_2018, coalesce(c.count_2019, 0) AS count_2019
    FROM counts c FULL OUTER JOIN cl_univ u ON c.physical_id = u.physical_id
)
SELECT physical_id, count_2015, count_2016, count_2017, count_2018, count_2019, (-2 * count_2015 - count_2016 + count_2018 + 2 * count_2019) / 10.0 AS ols_coef FROM filled ORDER BY physical_id
