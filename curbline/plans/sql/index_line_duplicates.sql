-- Street keys listed on several lines of one lookup file: the last line is kept, earlier ones are ignored.
WITH l AS (
    SELECT DISTINCT file_name, line_no, split_part(line, ',', 1) AS street FROM street_index
)
SELECT file_name, street, CAST(count(*) AS BIGINT) AS lines, max(line_no) AS kept_line,
       list(line_no ORDER BY line_no) FILTER (WHERE line_no < (SELECT max(line_no) FROM l l2 WHERE l2.file_name = l.file_name AND l2.street = l.street)) AS dropped_lines
FROM l GROUP BY file_name, street HAVING count(*) > 1
