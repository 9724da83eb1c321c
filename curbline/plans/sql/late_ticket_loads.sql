-- Report-year tickets and those loaded on or after January 1 (UTC) of the next year.
WITH t AS (
    SELECT regexp_extract(issue_date, '[^/]*$') AS year, loaded_at FROM parking_tickets
)
SELECT year, CAST(count(*) AS BIGINT) AS tickets,
       CAST(count_if(loaded_at >= make_timestamp(CAST(year AS INTEGER) + 1, 1, 1, 0, 0, 0)) AS BIGINT) AS late,
       count_if(loaded_at >= make_timestamp(CAST(year AS INTEGER) + 1, 1, 1, 0, 0, 0)) / count(*) * 100.0 AS late_pct
FROM t WHERE year IN ('2015', '2016', '2017', '2018', '2019') GROUP BY year
