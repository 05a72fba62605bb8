SELECT plaza_id, date_trunc('hour', passed_at) AS hour_start, vehicle_type, count(*) AS passages,
       count(DISTINCT vehicle_no) AS vehicles, sum(axles)::BIGINT AS axles
FROM ({{toll_typed_records}}) GROUP BY ALL
