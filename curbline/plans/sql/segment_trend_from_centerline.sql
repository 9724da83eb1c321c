-- Flagship report with the lookup and ids derived from the centerline; smallest bound at or above the house wins.
WITH built AS (
    SELECT TRY_CAST(borocode AS INTEGER) AS borough, upper(full_stree) AS street, 1 AS parity,
           TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT) AS bound, CAST(physical_id AS VARCHAR) AS physical_id, line_no AS seg_order
    FROM centerline WHERE TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT TRY_CAST(borocode AS INTEGER), upper(full_stree), 0,
           TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), CAST(physical_id AS VARCHAR), line_no
    FROM centerline WHERE TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT) IS NOT NULL
), tk AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, summons_number, violation_county, house_number, street_name, issue_date,
           CASE violation_county WHEN 'NY' THEN 1 WHEN 'BX' THEN 2 WHEN 'BK' THEN 3 WHEN 'K' THEN 3 WHEN 'Q' THEN 4 WHEN 'QN' THEN 4 WHEN 'ST' THEN 5 END AS borough, upper(street_name) AS street, TRY_CAST(NULLIF(regexp_replace(house_number, '[^0-9]', '', 'g'), '') AS BIGINT) AS house,
           CASE WHEN regexp_extract(issue_date, '[^/]*$') IN ('2015', '2016', '2017', '2018', '2019') THEN CAST(regexp_extract(issue_date, '[^/]*$') AS INTEGER) - 2015 END AS slot
    FROM parking_tickets
), cm AS (
    SELECT tk.rid, arg_min(b.physical_id, (b.bound, b.seg_order)) AS physical_id
    FROM tk JOIN built b ON b.borough = tk.borough AND b.street = tk.street
                        AND b.parity = tk.house % 2 AND b.bound >= tk.house
    GROUP BY tk.rid
), matched AS (
    SELECT tk.*, cm.physical_id FROM tk JOIN cm USING (rid) WHERE cm.physical_id IS NOT NULL AND cm.physical_id <> ''
), counts AS (
    SELECT physical_id,
           CAST(count_if(slot = 0) AS BIGINT) AS count_2015,
           CAST(count_if(slot = 1) AS BIGINT) AS count_2016,
           CAST(count_if(slot = 2) AS BIGINT) AS count_2017,
           CAST(count_if(slot = 3) AS BIGINT) AS count_2018,
           CAST(count_if(slot = 4) AS BIGINT) AS count_2019
    FROM matched WHERE slot IS NOT NULL 
    GROUP BY physical_id
), cl_univ AS (SELECT DISTINCT CAST(physical_id AS VARCHAR) AS physical_id FROM centerline), filled AS (
    SELECT coalesce(c.physical_id, u.physical_id) AS physical_id, coalesce(c.count_2015, 0) AS count_2015, coalesce(c.count_2016, 0) AS count_2016, coalesce(c.count_2017, 0) AS count_2017, coalesce(c.count_2018, 0) AS count_2018, coalesce(c.count_2019, 0) AS count_2019
    FROM counts c FULL OUTER JOIN cl_univ u ON c.physical_id = u.physical_id
)
SELECT physical_id, count_2015, count_2016, count_2017, count_2018, count_2019, (-2 * count_2015 - count_2016 + count_2018 + 2 * count_2019) / 10.0 AS ols_coef FROM filled ORDER BY physical_id
