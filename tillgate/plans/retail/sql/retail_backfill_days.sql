WITH days AS (SELECT DATE '2023-07-17' + range::INT AS day FROM range(15)),
sheets AS (
    SELECT coalesce(i.day, c.change_date) AS day, coalesce(i.dimension, c.dimension) AS dimension,
           coalesce(i.id, c.id) AS id, coalesce(c.label, i.label) AS label
    FROM (SELECT *, unnest((SELECT list(day) FROM days)) AS day FROM ({{initial_sheets}})) i
    FULL JOIN ({{accepted_changes}}) c
      ON c.change_date = i.day AND c.dimension = i.dimension AND c.id IS NOT DISTINCT FROM i.id
), labelled AS (
    SELECT t.* EXCLUDE (received_at), u.first_name || ' ' || u.last_name AS full_name,
           g.gender_name, c.label AS category, p.label AS payment_method, m.label AS shopping_mall
    FROM customer_transaction t
    LEFT JOIN master_user u ON u.id IS NOT DISTINCT FROM t.user_id
    LEFT JOIN master_gender g ON g.id IS NOT DISTINCT FROM t.gender_id
    LEFT JOIN (FROM sheets WHERE dimension = 'category') c
           ON c.day = t.invoice_date AND c.id IS NOT DISTINCT FROM t.category_id
    LEFT JOIN (FROM sheets WHERE dimension = 'payment_method') p
           ON p.day = t.invoice_date AND p.id IS NOT DISTINCT FROM t.payment_method_id
    LEFT JOIN (FROM sheets WHERE dimension = 'shopping_mall') m
           ON m.day = t.invoice_date AND m.id IS NOT DISTINCT FROM t.shopping_mall_id
    WHERE t.invoice_date IN (FROM days)
)
SELECT {{fact_columns}}
FROM ({{cleaned_rows}}) ANTI JOIN stored_fact USING (invoice_no)
QUALIFY invoice_no IS NULL OR invoice_date = min(invoice_date) OVER (PARTITION BY invoice_no)
