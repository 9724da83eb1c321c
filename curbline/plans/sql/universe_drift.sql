-- Ids only in the shipped id list or only in the centerline.
WITH universe AS (
    SELECT DISTINCT regexp_replace(line, '\s+$', '') AS physical_id FROM segment_list
), cl_univ AS (SELECT DISTINCT CAST(physical_id AS VARCHAR) AS physical_id FROM centerline)
SELECT physical_id, 'list_only' AS side FROM (SELECT physical_id FROM universe EXCEPT SELECT physical_id FROM cl_univ)
UNION ALL
SELECT physical_id, 'centerline_only' AS side FROM (SELECT physical_id FROM cl_univ EXCEPT SELECT physical_id FROM universe)
