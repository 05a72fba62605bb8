SELECT dimension, id, count(*) AS transactions,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM ({{transaction_ids}}) t
ANTI JOIN ({{lookup_entries}}) e ON e.dimension = t.dimension AND e.id IS NOT DISTINCT FROM t.id
GROUP BY ALL
