SELECT dimension, id, label FROM ({{sheet_rows}}) WHERE change_date IS NULL
