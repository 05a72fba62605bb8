SELECT unnest(['user', 'gender', 'category', 'payment_method', 'shopping_mall']) AS dimension,
       unnest([user_id, gender_id, category_id, payment_method_id, shopping_mall_id]) AS id,
       invoice_date
FROM customer_transaction
