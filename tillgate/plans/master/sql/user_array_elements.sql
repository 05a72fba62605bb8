WITH pages AS (
    SELECT response_id,
           CASE WHEN json_valid(body) THEN json_extract(body, '$.users[*]') END AS users
    FROM user_responses
), elements AS (
    SELECT response_id, generate_subscripts(users, 1)::INT AS position, unnest(users) AS element
    FROM pages
)
SELECT *, CASE WHEN json_type(element, '$.id') IN ('BIGINT', 'UBIGINT')
               THEN TRY_CAST(element ->> '$.id' AS BIGINT) END AS id
FROM elements
