SELECT invoice_no, count(*) AS new_rows, min(received_at) AS first_received_at
FROM customer_transaction ANTI JOIN stored_fact USING (invoice_no)
GROUP BY invoice_no
