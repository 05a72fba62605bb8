SELECT plaza_id, vehicle_no, passed_at, count(*) AS copies,
       count(DISTINCT delivery_id) > 1 AS across_deliveries,
       min(delivery_id) AS delivery_id, first(line_no ORDER BY delivery_id, line_no) AS line_no
FROM ({{toll_typed_records}})
WHERE plaza_id IS NOT NULL AND vehicle_no IS NOT NULL AND passed_at IS NOT NULL
GROUP BY plaza_id, vehicle_no, passed_at
HAVING count(*) > 1
