SELECT * EXCLUDE (received_at),
       {{price_value}} AS price_value,
       CASE WHEN price IS NULL OR lower(trim(price, ' ')) IN ('', 'nan') THEN 'missing'
            WHEN price_value IS NULL THEN 'unreadable'
            WHEN price_value <= 0 THEN 'not_positive'
            ELSE 'ok' END AS price_status,
       concat_ws(',',
                 CASE WHEN invoice_no IS NULL THEN 'invoice_no' END,
                 CASE WHEN invoice_date IS NULL THEN 'invoice_date' END,
                 CASE WHEN user_id IS NULL THEN 'user_id' END,
                 CASE WHEN gender_id IS NULL THEN 'gender_id' END,
                 CASE WHEN category_id IS NULL THEN 'category_id' END,
                 CASE WHEN quantity IS NULL THEN 'quantity' END,
                 CASE WHEN payment_method_id IS NULL THEN 'payment_method_id' END,
                 CASE WHEN shopping_mall_id IS NULL THEN 'shopping_mall_id' END) AS null_columns
FROM customer_transaction
