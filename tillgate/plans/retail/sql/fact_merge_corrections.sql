WITH corrections AS (
    SELECT {{fact_columns}} FROM ({{retail_stage_transactions}}) WHERE invoice_no IS NOT NULL
)
FROM stored_fact ANTI JOIN corrections USING (invoice_no) UNION ALL FROM corrections
