SELECT * FROM stored_fact WHERE invoice_no IS NOT NULL
UNION ALL
SELECT DISTINCT * FROM stored_fact WHERE invoice_no IS NULL
