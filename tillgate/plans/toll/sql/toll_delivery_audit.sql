WITH positions AS (
    SELECT delivery_id, line_no, count(*) AS files,
           count(*) FILTER (file_name = 'vehicle-data.csv') AS v,
           count(*) FILTER (file_name = 'tollplaza-data.tsv') AS p,
           count(*) FILTER (file_name = 'payment-data.txt') AS m
    FROM toll_lines GROUP BY ALL
)
SELECT delivery_id, sum(v)::BIGINT AS vehicle_lines, sum(p)::BIGINT AS plaza_lines,
       sum(m)::BIGINT AS payment_lines, sum(files - v - p - m)::BIGINT AS other_lines,
       count(*) FILTER (v + p + m IN (1, 2)) AS padded_lines,
       CASE WHEN 0 IN (vehicle_lines, plaza_lines, payment_lines) THEN 'missing_file'
            WHEN padded_lines > 0 THEN 'uneven'
            ELSE 'ok' END AS status
FROM positions GROUP BY delivery_id
