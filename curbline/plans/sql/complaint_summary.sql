-- Complaints, distinct companies and truncated percentage per product and year.
WITH ck AS (
    SELECT coalesce(product, '') AS product, split_part(date_received, '-', 1) AS year, coalesce(company, '') AS company
    FROM consumer_complaints
), s AS (
    SELECT product, year, CAST(count(*) AS BIGINT) AS complaints, CAST(count(DISTINCT company) AS BIGINT) AS companies
    FROM ck GROUP BY product, year
)
SELECT product, year, complaints, companies, CAST(floor(companies / complaints * 100) AS BIGINT) AS company_pct FROM s
