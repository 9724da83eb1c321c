-- Holes of more than one number between consecutive ranges of a street side.
WITH sides AS (
    SELECT borocode, full_stree AS full_street, 1 AS parity, coalesce(TRY_CAST(NULLIF(regexp_replace(l_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS lo, coalesce(TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS hi, line_no, physical_id FROM centerline
    UNION ALL
    SELECT borocode, full_stree, 0, coalesce(TRY_CAST(NULLIF(regexp_replace(r_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0), coalesce(TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0), line_no, physical_id FROM centerline
), s AS (SELECT * FROM sides WHERE hi <> 0), o AS (
    SELECT *, lag(hi) OVER w AS prev_hi, lag(physical_id) OVER w AS prev_id
    FROM s WINDOW w AS (PARTITION BY borocode, full_street, parity ORDER BY lo, line_no)
)
SELECT borocode, full_street, parity, prev_hi + 2 AS gap_low, lo - 2 AS gap_high, prev_id AS before_id, physical_id AS after_id
FROM o WHERE lo - prev_hi > 2
