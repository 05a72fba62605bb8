WITH expected AS (
    SELECT 'daily/' || invoice_date || '/Master_Data.xlsx' AS path,
           invoice_date AS run_date, count(*) AS blocked_rows
    FROM customer_transaction WHERE invoice_date IS NOT NULL GROUP BY invoice_date
    UNION ALL
    SELECT unnest(['initial/Master_Data.xlsx', 'initial/Master_Gender.xml']), NULL, count(*)
    FROM customer_transaction
)
SELECT path, CASE WHEN content IS NULL THEN 'missing' ELSE 'empty' END AS problem,
       run_date, blocked_rows
FROM expected LEFT JOIN master_files USING (path)
WHERE coalesce(octet_length(content), 0) = 0
