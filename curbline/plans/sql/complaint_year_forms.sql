-- Year text before the first dash of the received date, with complaint counts.
SELECT split_part(date_received, '-', 1) AS year, CAST(count(*) AS BIGINT) AS complaints FROM consumer_complaints GROUP BY 1
