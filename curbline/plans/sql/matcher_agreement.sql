-- Outcome combination of the three matchers per ticket row.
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
), tk AS MATERIALIZED (
    SELECT row_number() OVER () AS rid, summons_number, violation_county, house_number, street_name, issue_date,
           CASE violation_county WHEN 'NY' THEN 1 WHEN 'BX' THEN 2 WHEN 'BK' THEN 3 WHEN 'K' THEN 3 WHEN 'Q' THEN 4 WHEN 'QN' THEN 4 WHEN 'ST' THEN 5 END AS borough, upper(street_name) AS street, TRY_CAST(NULLIF(regexp_replace(house_number, '[^0-9]', '', 'g'), '') AS BIGINT) AS house,
           CASE WHEN regexp_extract(issue_date, '[^/]*$') IN ('2015', '2016', '2017', '2018', '2019') THEN CAST(regexp_extract(issue_date, '[^/]*$') AS INTEGER) - 2015 END AS slot
    FROM parking_tickets
), cm AS (
    SELECT tk.rid, arg_min(idx.physical_id, idx.seg_order) AS physical_id
    FROM tk JOIN idx ON idx.borough = tk.borough AND idx.street = tk.street
                    AND idx.parity = tk.house % 2 AND idx.bound >= tk.house
    GROUP BY tk.rid
), matched AS (
    SELECT tk.*, cm.physical_id FROM tk JOIN cm USING (rid)
    WHERE cm.physical_id IS NOT NULL AND cm.physical_id <> ''
), a_c AS (
    SELECT CAST(physical_id AS VARCHAR) AS physical_id, full_stree, st_name,
           TRY_CAST(NULLIF(regexp_extract(l_low_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS ll, TRY_CAST(NULLIF(regexp_extract(l_high_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS lh, TRY_CAST(NULLIF(regexp_extract(r_low_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS rl, TRY_CAST(NULLIF(regexp_extract(r_high_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS rh,
           coalesce(TRY_CAST(NULLIF(regexp_replace(l_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS dll, coalesce(TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS dlh, coalesce(TRY_CAST(NULLIF(regexp_replace(r_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS drl, coalesce(TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS drh, line_no
    FROM centerline
), t2 AS (
    SELECT rid, street_name, TRY_CAST(NULLIF(regexp_extract(house_number, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS h FROM tk
), pairs AS (
    SELECT t2.rid, count(*) AS n FROM t2 JOIN a_c c ON (t2.street_name = c.full_stree OR t2.street_name = c.st_name)
        AND ((t2.h % 2 = 1 AND t2.h BETWEEN c.ll AND c.lh) OR (t2.h % 2 = 0 AND t2.h BETWEEN c.rl AND c.rh))
    GROUP BY t2.rid
), first AS (
    SELECT tk.rid, arg_min(c.physical_id, c.line_no) AS physical_id
    FROM tk JOIN a_c c ON c.full_stree = tk.street_name
        AND ((tk.house % 2 = 1 AND tk.house BETWEEN c.dll AND c.dlh) OR (tk.house % 2 = 0 AND tk.house BETWEEN c.drl AND c.drh))
    GROUP BY tk.rid
), o AS (
    SELECT CASE WHEN p.n IS NULL THEN '0' WHEN p.n = 1 THEN '1' ELSE 'many' END AS all_ranges,
           f.physical_id IS NOT NULL AS first_range, m.physical_id IS NOT NULL AS ceiling,
           coalesce(f.physical_id = m.physical_id, false) AS same_id
    FROM tk LEFT JOIN pairs p USING (rid) LEFT JOIN first f USING (rid) LEFT JOIN matched m USING (rid)
)
SELECT all_ranges, first_range, ceiling, same_id, CAST(count(*) AS BIGINT) AS tickets FROM o GROUP BY ALL
