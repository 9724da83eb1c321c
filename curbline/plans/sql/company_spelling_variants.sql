-- Company names that differ only in case or outer white space (Unicode White_Space).
WITH r AS (
    SELECT company, upper(regexp_replace(company, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) AS folded FROM consumer_complaints WHERE company IS NOT NULL
)
SELECT folded, CAST(count(DISTINCT company) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS complaints
FROM r WHERE folded <> '' GROUP BY folded HAVING count(DISTINCT company) >= 2
