WITH statuses AS (
    SELECT response_id,
           CASE WHEN body IS NULL OR regexp_full_match(body, '[ \t\r\n]*') THEN 'empty'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(body, '$.users') = 'ARRAY' THEN 'ok'
                ELSE 'no_users' END AS status
    FROM user_responses
)
SELECT response_id, status,
       CASE WHEN status = 'ok' THEN count(position) END AS elements,
       CASE WHEN status = 'ok' THEN count(position) - count(id) END AS without_id,
       CASE WHEN status = 'ok' THEN count(position) FILTER (
           (element ->> '$.firstName') IS NULL OR (element ->> '$.lastName') IS NULL)
       END AS without_name
FROM statuses LEFT JOIN ({{user_array_elements}}) USING (response_id)
GROUP BY response_id, status
