WITH initial AS ({{initial_sheets}}),
changes AS (
    SELECT dimension, change_date, id, count(*) AS copies, min(label) AS label
    FROM ({{sheet_rows}}) WHERE change_date IS NOT NULL GROUP BY ALL
), uses AS ({{transaction_ids}})
SELECT dimension, change_date, id,
       CASE WHEN copies > 1 THEN 'rejected'
            WHEN NOT EXISTS (FROM initial i WHERE i.dimension = c.dimension
                             AND i.id IS NOT DISTINCT FROM c.id) THEN 'insert'
            WHEN label IS NOT NULL
                 AND EXISTS (FROM initial i WHERE i.dimension = c.dimension
                             AND i.id IS NOT DISTINCT FROM c.id
                             AND i.label IS DISTINCT FROM c.label) THEN 'update'
            ELSE 'none' END AS action,
       CASE WHEN copies = 1 THEN label END AS new_label,
       (SELECT count(*) FROM uses u WHERE u.dimension = c.dimension
        AND u.invoice_date = c.change_date AND u.id IS NOT DISTINCT FROM c.id) AS transactions
FROM changes c
