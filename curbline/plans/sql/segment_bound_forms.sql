-- Bounds of each centerline record as 32-bit integers and as digits-or-zero.
SELECT line_no, physical_id,
       TRY_CAST(NULLIF(regexp_extract(l_low_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS l_low_int, TRY_CAST(NULLIF(regexp_extract(l_high_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS l_high_int,
       TRY_CAST(NULLIF(regexp_extract(r_low_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS r_low_int, TRY_CAST(NULLIF(regexp_extract(r_high_hn, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS r_high_int,
       coalesce(TRY_CAST(NULLIF(regexp_replace(l_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS l_low_digits, coalesce(TRY_CAST(NULLIF(regexp_replace(l_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS l_high_digits,
       coalesce(TRY_CAST(NULLIF(regexp_replace(r_low_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS r_low_digits, coalesce(TRY_CAST(NULLIF(regexp_replace(r_high_hn, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS r_high_digits
FROM centerline
