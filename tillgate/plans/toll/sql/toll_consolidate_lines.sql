SELECT delivery_id, line_no,
       concat(v.extracted, ',', p.extracted, ',', m.extracted) AS line,
       list_count([v.extracted, p.extracted, m.extracted])::INT AS files_present
FROM ({{toll_extract_vehicle_fields}}) v
FULL JOIN ({{toll_extract_plaza_fields}}) p USING (delivery_id, line_no)
FULL JOIN ({{toll_extract_payment_fields}}) m USING (delivery_id, line_no)
