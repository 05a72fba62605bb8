WITH labelled AS ({{enrich_transactions}})
{{cleaned_rows}}
