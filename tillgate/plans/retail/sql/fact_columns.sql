invoice_no, invoice_date, user_id, full_name, gender_id, gender_name AS gender, category_id,
category, quantity, price, payment_method_id, payment_method, shopping_mall_id, shopping_mall
