-- The rows of `picked`, labelled from the master tables and from `sheets`.
SELECT t.*, u.first_name || ' ' || u.last_name AS full_name, g.gender_name,
       c.label AS category, p.label AS payment_method, m.label AS shopping_mall
FROM (SELECT * EXCLUDE (received_at) FROM picked) t
LEFT JOIN master_user u ON u.id IS NOT DISTINCT FROM t.user_id
LEFT JOIN master_gender g ON g.id IS NOT DISTINCT FROM t.gender_id
LEFT JOIN (FROM sheets WHERE dimension = 'category') c ON c.id IS NOT DISTINCT FROM t.category_id
LEFT JOIN (FROM sheets WHERE dimension = 'payment_method') p
       ON p.id IS NOT DISTINCT FROM t.payment_method_id
LEFT JOIN (FROM sheets WHERE dimension = 'shopping_mall') m
       ON m.id IS NOT DISTINCT FROM t.shopping_mall_id
