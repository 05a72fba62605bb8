WITH timeline AS (
    SELECT dimension, id, min(label) AS label, NULL::DATE AS change_date
    FROM ({{initial_sheets}}) GROUP BY dimension, id
    UNION ALL
    SELECT dimension, id, label, change_date FROM ({{accepted_changes}})
), openings AS (
    SELECT * FROM timeline
    WHERE id IS NOT NULL AND label IS NOT NULL
    QUALIFY label IS DISTINCT FROM
            lag(label) OVER (PARTITION BY dimension, id ORDER BY change_date NULLS FIRST)
)
SELECT dimension, id, (row_number() OVER w)::INT AS version, label,
       change_date AS valid_from, lead(change_date) OVER w AS valid_to
FROM openings
WINDOW w AS (PARTITION BY dimension, id ORDER BY change_date NULLS FIRST)
