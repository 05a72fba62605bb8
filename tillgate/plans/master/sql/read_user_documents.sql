SELECT response_id, position, id,
       CASE WHEN json_type(element, '$.firstName') = 'VARCHAR'
            THEN element ->> '$.firstName' END AS first_name,
       CASE WHEN json_type(element, '$.lastName') = 'VARCHAR'
            THEN element ->> '$.lastName' END AS last_name,
       first_name || ' ' || last_name AS full_name
FROM ({{user_array_elements}})
WHERE id IS NOT NULL
