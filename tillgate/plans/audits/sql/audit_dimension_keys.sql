WITH faulty AS (
    SELECT dimension, id, count(*) AS copies, count(DISTINCT label) AS variants
    FROM ({{lookup_entries}}) GROUP BY ALL HAVING id IS NULL OR count(*) > 1
)
SELECT f.*, count(t.dimension) AS transactions, count(t.dimension) * (f.copies - 1) AS extra_rows
FROM faulty f
LEFT JOIN ({{transaction_ids}}) t ON t.dimension = f.dimension AND t.id IS NOT DISTINCT FROM f.id
GROUP BY f.dimension, f.id, f.copies, f.variants
