SELECT dimension, label, count(*) AS row_count, sum(price * quantity) AS total_transactions
FROM ({{fact_labels}}) GROUP BY ALL
