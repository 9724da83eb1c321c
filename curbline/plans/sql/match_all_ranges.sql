-- Every ticket/centerline pair matching on full or short name, side and range (plain OR join).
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
)
SELECT summons_number, physical_id FROM ar
