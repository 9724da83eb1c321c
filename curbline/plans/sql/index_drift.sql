-- Lookup entries present only in the shipped files or only in the centerline.
WITH si AS (
    SELECT file_name, line_no, split_part(line, ',', 1) AS street,
           substr(line, strpos(line, ',') + 1) AS payload
    FROM street_index
), latest AS (
    SELECT * FROM si
    QUALIFY row_number() OVER (PARTITION BY file_name, street ORDER BY line_no DESC) = 1
), lists AS (
    SELECT CAST(regexp_extract(file_name, 'boro_([0-9]+)\.csv$', 1) AS INTEGER) AS borough, street,
           from_json(replace(payload, '''', '"'), '[["VARCHAR"]]') AS l
    FROM latest
), odd AS (
    SELECT borough, street, l, unnest(generate_series(1, len(l[1]))) AS i FROM lists
), even AS (
    SELECT borough, street, l, unnest(generate_series(1, len(l[3]))) AS i FROM lists
), idx AS (
    SELECT borough, street, 1 AS parity, CAST(l[1][i] AS BIGINT) AS bound, l[2][i] AS physical_id, CAST(i - 1 AS BIGINT) AS seg_order FROM odd
    UNION ALL
    SELECT borough, street, 0 AS parity, CAST(l[3][i] AS BIGINT) AS bound, l[4][i] AS physical_id, CAST(i - 1 AS BIGINT) AS seg_order FROM even
), built AS (
    SELECT TRY_CAST(borocode AS INTEGER) AS borough, upper(full_stree) AS street, 1 AS parity,
           TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT) AS bound, CAST(physical_id AS VARCHAR) AS physical_id, line_no AS seg_order
    FROM centerline WHERE TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT) IS NOT NULL
    UNION ALL
    SELECT TRY_CAST(borocode AS INTEGER), upper(full_stree), 0,
           TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), CAST(physical_id AS VARCHAR), line_no
    FROM centerline WHERE TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT) IS NOT NULL
), a AS (SELECT DISTINCT borough, street, parity, physical_id FROM idx),
b AS (SELECT DISTINCT borough, street, parity, physical_id FROM built)
SELECT *, 'index_only' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'centerline_only' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
