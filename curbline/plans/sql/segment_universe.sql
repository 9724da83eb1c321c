-- Distinct centerline ids as text.
WITH cl_univ AS (SELECT DISTINCT CAST(physical_id AS VARCHAR) AS physical_id FROM centerline)
SELECT physical_id FROM cl_univ
