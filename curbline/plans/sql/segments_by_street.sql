-- Centerline records per exact full name, ordered by line number.
SELECT full_stree AS full_street,
       list({'line_no': line_no, 'physical_id': physical_id, 'l_low_hn': l_low_hn, 'l_high_hn': l_high_hn,
             'r_low_hn': r_low_hn, 'r_high_hn': r_high_hn} ORDER BY line_no) AS segments
FROM centerline GROUP BY full_stree
