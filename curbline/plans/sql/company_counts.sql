-- Complaints per product, year and company.
WITH ck AS (
    SELECT coalesce(product, '') AS product, split_part(date_received, '-', 1) AS year, coalesce(company, '') AS company
    FROM consumer_complaints
)
SELECT product, year, company, CAST(count(*) AS BIGINT) AS complaints FROM ck GROUP BY ALL
