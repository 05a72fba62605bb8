WITH winners AS (
    SELECT delivery_id, record_no,
           min(line_no) FILTER (file_name = 'vehicle-data.csv') AS vehicle_line_no,
           min(line_no) FILTER (file_name = 'tollplaza-data.tsv') AS plaza_line_no,
           min(line_no) FILTER (file_name = 'payment-data.txt') AS payment_line_no
    FROM ({{numbered_lines}}) WHERE record_no IS NOT NULL GROUP BY ALL
), joined AS (
    SELECT w.*, concat(v.extracted, ',', p.extracted, ',', m.extracted) AS line
    FROM winners w
    LEFT JOIN ({{toll_extract_vehicle_fields}}) v
           ON v.delivery_id = w.delivery_id AND v.line_no = w.vehicle_line_no
    LEFT JOIN ({{toll_extract_plaza_fields}}) p
           ON p.delivery_id = w.delivery_id AND p.line_no = w.plaza_line_no
    LEFT JOIN ({{toll_extract_payment_fields}}) m
           ON m.delivery_id = w.delivery_id AND m.line_no = w.payment_line_no
)
SELECT * REPLACE ({{upper_cased_line}} AS line) FROM joined
