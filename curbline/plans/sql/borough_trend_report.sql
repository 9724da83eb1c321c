-- Trend per borough over ceiling matches.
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
), counts AS (
    SELECT borough,
           CAST(count_if(slot = 0) AS BIGINT) AS count_2015,
           CAST(count_if(slot = 1) AS BIGINT) AS count_2016,
           CAST(count_if(slot = 2) AS BIGINT) AS count_2017,
           CAST(count_if(slot = 3) AS BIGINT) AS count_2018,
           CAST(count_if(slot = 4) AS BIGINT) AS count_2019
    FROM matched WHERE slot IS NOT NULL 
    GROUP BY borough
)
SELECT borough, count_2015, count_2016, count_2017, count_2018, count_2019, (-2 * count_2015 - count_2016 + count_2018 + 2 * count_2019) / 10.0 AS ols_coef FROM counts
