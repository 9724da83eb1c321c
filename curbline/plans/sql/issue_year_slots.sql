-- Year text after the last slash, its report slot and ticket count.
SELECT yr AS year, CASE WHEN yr IN ('2015', '2016', '2017', '2018', '2019') THEN CAST(yr AS INTEGER) - 2015 END AS slot,
       CAST(count(*) AS BIGINT) AS tickets
FROM (SELECT regexp_extract(issue_date, '[^/]*$') AS yr FROM parking_tickets) t GROUP BY yr
