SELECT * FROM ({{sheet_rows}})
WHERE change_date IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY dimension, change_date, id) = 1
