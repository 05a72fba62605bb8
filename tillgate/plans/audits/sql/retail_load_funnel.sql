WITH steps AS (
    SELECT 'source' AS step, invoice_date, NULL::DOUBLE AS amount FROM customer_transaction
    UNION ALL
    SELECT 'joined', invoice_date, NULL FROM ({{enrich_transactions}})
    UNION ALL
    SELECT 'distinct', invoice_date, NULL FROM (SELECT DISTINCT * FROM ({{enrich_transactions}}))
    UNION ALL
    SELECT 'staged', invoice_date, NULL FROM ({{retail_stage_transactions}})
    UNION ALL
    SELECT 'new', invoice_date, price * quantity FROM ({{retail_append_new_invoices}})
)
SELECT invoice_date,
       count(*) FILTER (step = 'source') AS source_rows,
       count(*) FILTER (step = 'joined') AS joined_rows,
       count(*) FILTER (step = 'distinct') AS distinct_rows,
       count(*) FILTER (step = 'staged') AS staged_rows,
       count(*) FILTER (step = 'staged') - count(*) FILTER (step = 'new') AS loaded_rows,
       count(*) FILTER (step = 'new') AS new_rows,
       sum(amount) AS new_revenue
FROM steps GROUP BY invoice_date
