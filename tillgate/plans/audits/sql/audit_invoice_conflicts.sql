SELECT invoice_no, count(*) AS row_count,
       count(DISTINCT [invoice_date]) AS date_count,
       count(DISTINCT [user_id]) AS user_count,
       count(DISTINCT [shopping_mall_id]) AS mall_count,
       min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM customer_transaction
WHERE invoice_no IS NOT NULL
GROUP BY invoice_no
HAVING greatest(date_count, user_count, mall_count) > 1
