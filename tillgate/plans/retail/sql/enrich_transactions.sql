WITH picked AS (FROM customer_transaction), sheets AS ({{initial_sheets}})
SELECT * RENAME (gender AS gender_name) FROM (SELECT {{fact_columns}} FROM ({{labelled_rows}}))
