-- The four address fields of every ticket row, unchanged.
SELECT issue_date, violation_county, house_number, street_name FROM parking_tickets
