SELECT gender_name AS gender, sum(price * quantity) AS total_transactions
FROM ({{retail_stage_transactions}})
WHERE invoice_date < DATE '2023-07-17'
GROUP BY gender_name
