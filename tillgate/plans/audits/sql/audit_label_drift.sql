SELECT dimension, id, label, count(*) AS row_count, min(invoice_date) AS first_date,
       max(invoice_date) AS last_date, sum(price * quantity) AS revenue
FROM ({{fact_labels}})
WHERE id IS NOT NULL
GROUP BY dimension, id, label
QUALIFY count(*) OVER (PARTITION BY dimension, id) > 1
