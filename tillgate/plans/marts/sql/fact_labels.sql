SELECT 'gender' AS dimension, gender_id AS id, gender AS label, * FROM stored_fact
UNION ALL
SELECT 'category', category_id, category, * FROM stored_fact
UNION ALL
SELECT 'payment_method', payment_method_id, payment_method, * FROM stored_fact
UNION ALL
SELECT 'shopping_mall', shopping_mall_id, shopping_mall, * FROM stored_fact
