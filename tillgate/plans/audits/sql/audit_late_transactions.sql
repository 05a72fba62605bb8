SELECT invoice_date, count(*) AS row_count,
       count(*) FILTER (days_late > 0) AS late_rows,
       count(*) FILTER (invoice_date IS NULL
                        OR days_late > 0 AND received_at >= TIMESTAMP '2023-07-17') AS missed_rows,
       coalesce(max(days_late) FILTER (days_late > 0), 0)::INT AS max_days_late
FROM (SELECT *, received_at::DATE - invoice_date AS days_late FROM customer_transaction)
GROUP BY invoice_date
