-- Three numeric readings of each distinct house-number text.
SELECT house_number, TRY_CAST(NULLIF(regexp_extract(house_number, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1), '') AS INTEGER) AS as_int, TRY_CAST(NULLIF(regexp_replace(house_number, '[^0-9]', '', 'g'), '') AS BIGINT) AS digits,
       coalesce(TRY_CAST(NULLIF(regexp_replace(house_number, '[^0-9]', '', 'g'), '') AS BIGINT), 0) AS digits_or_zero, CAST(count(*) AS BIGINT) AS tickets
FROM parking_tickets GROUP BY house_number
