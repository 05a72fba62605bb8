SELECT coalesce(i.dimension, c.dimension) AS dimension,
       coalesce(i.id, c.id) AS id,
       coalesce(c.label, i.label) AS label
FROM ({{initial_sheets}}) i
FULL JOIN (SELECT * FROM ({{accepted_changes}}) WHERE change_date = DATE '2023-07-17') c
  ON c.dimension = i.dimension AND c.id IS NOT DISTINCT FROM i.id
