SELECT * EXCLUDE (received_at), count(*) AS copies,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM customer_transaction GROUP BY ALL
