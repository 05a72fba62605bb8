WITH latest AS (
    SELECT * FROM ({{accepted_changes}})
    QUALIFY row_number() OVER (
        PARTITION BY dimension, id ORDER BY label IS NULL, change_date DESC) = 1
)
SELECT coalesce(i.dimension, c.dimension) AS dimension,
       coalesce(i.id, c.id) AS id,
       coalesce(c.label, i.label) AS label,
       CASE WHEN c.label IS NOT NULL THEN c.change_date END AS changed_on
FROM ({{initial_sheets}}) i
FULL JOIN latest c ON c.dimension = i.dimension AND c.id IS NOT DISTINCT FROM i.id
