SELECT gender, sum(price * quantity) AS total_transactions FROM stored_fact GROUP BY gender
