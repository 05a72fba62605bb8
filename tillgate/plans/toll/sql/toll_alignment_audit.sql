SELECT delivery_id, line_no,
       min(record_no) FILTER (file_name = 'vehicle-data.csv') AS vehicle_record,
       min(record_no) FILTER (file_name = 'tollplaza-data.tsv') AS plaza_record,
       min(record_no) FILTER (file_name = 'payment-data.txt') AS payment_record
FROM ({{numbered_lines}})
GROUP BY delivery_id, line_no
HAVING count(DISTINCT record_no) > 1
