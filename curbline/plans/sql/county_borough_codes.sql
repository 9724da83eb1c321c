-- Borough number and ticket count of each county code.
SELECT violation_county, CASE violation_county WHEN 'NY' THEN 1 WHEN 'BX' THEN 2 WHEN 'BK' THEN 3 WHEN 'K' THEN 3 WHEN 'Q' THEN 4 WHEN 'QN' THEN 4 WHEN 'ST' THEN 5 END AS borough, CAST(count(*) AS BIGINT) AS tickets FROM parking_tickets GROUP BY violation_county
