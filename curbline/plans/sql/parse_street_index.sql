-- Lookup lines parsed into one row per listed bound (latest line per file and key).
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
)
SELECT borough, street, parity, bound, physical_id, seg_order FROM idx
