SELECT user_id,
       first(full_name ORDER BY invoice_date DESC NULLS LAST, full_name)
           FILTER (full_name IS NOT NULL) AS full_name,
       count(DISTINCT invoice_no) AS invoices,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date,
       sum(price * quantity) AS revenue
FROM stored_fact GROUP BY user_id
