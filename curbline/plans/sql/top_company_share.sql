-- Largest company's count and truncated share per product and year.
WITH ck AS (
    SELECT coalesce(product, '') AS product, split_part(date_received, '-', 1) AS year, coalesce(company, '') AS company
    FROM consumer_complaints
), c AS (SELECT product, year, company, count(*) AS n FROM ck GROUP BY ALL)
SELECT product, year, CAST(sum(n) AS BIGINT) AS complaints, CAST(max(n) AS BIGINT) AS top_complaints,
       CAST(floor(max(n) / sum(n) * 100) AS BIGINT) AS top_pct
FROM c GROUP BY product, year
