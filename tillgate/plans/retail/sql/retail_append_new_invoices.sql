SELECT {{fact_columns}}
FROM ({{retail_stage_transactions}}) ANTI JOIN stored_fact USING (invoice_no)
