-- First containing centerline record per ticket row, by smallest line number.
WITH fr_t AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, summons_number, house_number, street_name,
           TRY_CAST(NULLIF(regexp_replace(house_number, '[^0-9]', '', 'g'), '') AS BIGINT) AS house, CASE WHEN regexp_extract(issue_date, '[^/]*$') IN ('2015', '2016', '2017', '2018', '2019') THEN CAST(regexp_extract(issue_date, '[^/]*$') AS INTEGER) - 2015 END AS slot
    FROM parking_tickets
), fr_c AS (
    SELECT CAST(physical_id AS VARCHAR) AS physical_id, full_stree, line_no,
           coalesce(TRY_CAST(NULLIF(regexp_replace(l_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS ll, coalesce(TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS lh, coalesce(TRY_CAST(NULLIF(regexp_replace(r_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS rl, coalesce(TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS rh
    FROM centerline
), fm AS (
    SELECT t.rid, arg_min(c.physical_id, c.line_no) AS physical_id
    FROM fr_t t JOIN fr_c c ON c.full_stree = t.street_name
        AND ((t.house % 2 = 1 AND t.house BETWEEN c.ll AND c.lh) OR (t.house % 2 = 0 AND t.house BETWEEN c.rl AND c.rh))
    WHERE t.house IS NOT NULL
    GROUP BY t.rid
), fr AS (
    SELECT fr_t.*, fm.physical_id FROM fr_t JOIN fm USING (rid)
)
SELECT summons_number, house_number, street_name, physical_id FROM fr
