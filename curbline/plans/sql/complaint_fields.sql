-- Date, product and company of every complaint row, unchanged.
SELECT date_received, product, company FROM consumer_complaints
