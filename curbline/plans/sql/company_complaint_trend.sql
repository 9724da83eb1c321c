-- Complaints per company and report year with the slope.
WITH ck AS (
    SELECT coalesce(product, '') AS product, split_part(date_received, '-', 1) AS year, coalesce(company, '') AS company
    FROM consumer_complaints
), y AS (
    SELECT company, CASE WHEN year IN ('2015', '2016', '2017', '2018', '2019') THEN CAST(year AS INTEGER) - 2015 END AS slot FROM ck
), counts AS (
    SELECT company,
           CAST(count_if(slot = 0) AS BIGINT) AS count_2015,
           CAST(count_if(slot = 1) AS BIGINT) AS count_2016,
           CAST(count_if(slot = 2) AS BIGINT) AS count_2017,
           CAST(count_if(slot = 3) AS BIGINT) AS count_2018,
           CAST(count_if(slot = 4) AS BIGINT) AS count_2019
    FROM y WHERE slot IS NOT NULL 
    GROUP BY company
)
SELECT company, count_2015, count_2016, count_2017, count_2018, count_2019, (-2 * count_2015 - count_2016 + count_2018 + 2 * count_2019) / 10.0 AS ols_coef FROM counts
