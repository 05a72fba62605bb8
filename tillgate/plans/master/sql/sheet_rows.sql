SELECT 'category' AS dimension, id, category AS label, change_date FROM master_category
UNION ALL
SELECT 'payment_method', id, payment_method, change_date FROM master_payment_method
UNION ALL
SELECT 'shopping_mall', id, shopping_mall, change_date FROM master_shopping_mall
