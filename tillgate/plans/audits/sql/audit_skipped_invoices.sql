WITH source AS (
    SELECT invoice_no, count(*) AS source_rows, sum({{price_value}} * quantity) AS source_revenue,
           max(invoice_date) AS source_date
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM customer_transaction)
    WHERE {{price_value}} > 0
    GROUP BY invoice_no
), fact AS (
    SELECT invoice_no, count(*) AS fact_rows, sum(price * quantity) AS fact_revenue,
           max(invoice_date) AS fact_date
    FROM stored_fact GROUP BY invoice_no
)
SELECT invoice_no, source_rows, fact_rows, source_revenue, fact_revenue, source_date, fact_date
FROM source JOIN fact USING (invoice_no)
