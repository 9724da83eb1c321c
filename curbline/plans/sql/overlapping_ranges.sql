-- Pairs of records on one street side whose ranges intersect (self-join).
WITH sides AS (
    SELECT borocode, full_stree AS full_street, 1 AS parity, coalesce(TRY_CAST(NULLIF(regexp_replace(l_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS lo, coalesce(TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS hi, line_no, physical_id FROM centerline
    UNION ALL
    SELECT borocode, full_stree, 0, coalesce(TRY_CAST(NULLIF(regexp_replace(r_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0), coalesce(TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0), line_no, physical_id FROM centerline
), s AS (SELECT * FROM sides WHERE hi <> 0)
SELECT DISTINCT a.borocode, a.full_street, a.parity, a.line_no AS first_line, b.line_no AS second_line,
       a.physical_id AS first_id, b.physical_id AS second_id
FROM s a JOIN s b ON a.borocode = b.borocode AND a.full_street = b.full_street AND a.parity = b.parity
    AND a.line_no < b.line_no AND a.lo <= b.hi AND b.lo <= a.hi
