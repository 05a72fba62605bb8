WITH changes AS (
    SELECT * FROM (SELECT DISTINCT id, first_name, last_name FROM ({{read_user_documents}}))
    QUALIFY count(*) OVER (PARTITION BY id) = 1
), merged AS (
    SELECT coalesce(u.id, c.id) AS id,
           coalesce(c.first_name, u.first_name) AS first_name,
           coalesce(c.last_name, u.last_name) AS last_name,
           u.id IS NULL AS added, u.first_name AS old_first, u.last_name AS old_last
    FROM master_user u FULL JOIN changes c ON c.id = u.id
)
SELECT id, first_name, last_name, first_name || ' ' || last_name AS full_name,
       CASE WHEN added THEN 'insert'
            WHEN first_name IS DISTINCT FROM old_first
              OR last_name IS DISTINCT FROM old_last THEN 'update'
            ELSE 'none' END AS action
FROM merged
