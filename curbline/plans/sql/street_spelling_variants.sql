-- Ticket street names that differ only in case or spacing (Unicode White_Space).
WITH r AS (
    SELECT street_name, upper(regexp_replace(regexp_replace(street_name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'), '[\s\p{Z}\x{85}\x{0B}]+', ' ', 'g')) AS folded
    FROM parking_tickets WHERE street_name IS NOT NULL
)
SELECT folded, CAST(count(DISTINCT street_name) AS BIGINT) AS spellings, CAST(count(*) AS BIGINT) AS tickets
FROM r WHERE folded <> '' GROUP BY folded HAVING count(DISTINCT street_name) >= 2
