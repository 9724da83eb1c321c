-- Ceiling lookup derived from the centerline's high bounds.
WITH built AS (
    SELECT TRY_CAST(borocode AS INTEGER) AS borough, upper(full_stree) AS street, 1 AS parity,
           TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT) AS bound, CAST(physical_id AS VARCHAR) AS physical_id, line_no AS seg_order
    FROM centerline WHERE TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT TRY_CAST(borocode AS INTEGER), upper(full_stree), 0,
           TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), CAST(physical_id AS VARCHAR), line_no
    FROM centerline WHERE TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT) IS NOT NULL
)
SELECT borough, street, parity, bound, physical_id, seg_order FROM built
