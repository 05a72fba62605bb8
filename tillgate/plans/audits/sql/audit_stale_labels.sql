WITH history AS ({{master_label_history}}),
sales AS (SELECT DISTINCT * EXCLUDE (received_at) FROM customer_transaction WHERE {{price_value}} > 0),
uses AS (
    SELECT unnest(['category', 'payment_method', 'shopping_mall']) AS dimension,
           unnest([category_id, payment_method_id, shopping_mall_id]) AS id, invoice_date,
           if(invoice_date < DATE '2023-07-17', 'initial', 'daily') AS mode
    FROM sales
), labelled AS (
    SELECT t.*, list_transform(
        [coalesce(c.label, i.label), v.label],
        lambda x: if(t.dimension = 'category' AND x = 'Food & Beverage', 'Food and Beverage', x)
    ) AS labels
    FROM uses t
    JOIN history v ON v.dimension = t.dimension AND v.id = t.id
                  AND t.invoice_date >= v.valid_from AND coalesce(t.invoice_date < v.valid_to, true)
    LEFT JOIN (FROM history WHERE valid_from IS NULL) i ON i.dimension = t.dimension AND i.id = t.id
    LEFT JOIN ({{accepted_changes}}) c ON c.dimension = t.dimension AND c.id = t.id
                                      AND c.change_date = t.invoice_date AND t.mode = 'daily'
)
SELECT mode, dimension, id, labels[1] AS loaded_label, labels[2] AS valid_label,
       count(*) AS transactions, min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM labelled
WHERE labels[1] IS DISTINCT FROM labels[2]
GROUP BY ALL
