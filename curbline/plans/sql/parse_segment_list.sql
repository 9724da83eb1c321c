-- Distinct ids of the id list, trailing white space removed.
WITH universe AS (
    SELECT DISTINCT regexp_replace(line, '\s+$', '') AS physical_id FROM segment_list
)
SELECT physical_id FROM universe
