-- Three companies with most complaints per product and year.
WITH ck AS (
    SELECT coalesce(product, '') AS product, split_part(date_received, '-', 1) AS year, coalesce(company, '') AS company
    FROM consumer_complaints
), c AS (SELECT product, year, company, CAST(count(*) AS BIGINT) AS complaints FROM ck GROUP BY ALL)
SELECT product, year, CAST(rank AS INTEGER) AS rank, company, complaints FROM (
    SELECT *, row_number() OVER (PARTITION BY product, year ORDER BY complaints DESC, company) AS rank FROM c
) r WHERE rank <= 3
