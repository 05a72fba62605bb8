WITH latest AS (FROM ({{master_label_history}}) WHERE valid_to IS NULL)
SELECT f.* REPLACE (
    coalesce(CASE c.label WHEN 'Food & Beverage' THEN 'Food and Beverage' ELSE c.label END,
             f.category) AS category,
    coalesce(p.label, f.payment_method) AS payment_method,
    coalesce(m.label, f.shopping_mall) AS shopping_mall)
FROM stored_fact f
LEFT JOIN (FROM latest WHERE dimension = 'category') c ON c.id = f.category_id
LEFT JOIN (FROM latest WHERE dimension = 'payment_method') p ON p.id = f.payment_method_id
LEFT JOIN (FROM latest WHERE dimension = 'shopping_mall') m ON m.id = f.shopping_mall_id
