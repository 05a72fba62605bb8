SELECT 'user' AS dimension, id, [first_name, last_name] AS label FROM master_user
UNION ALL
SELECT 'gender', id, [gender_name] FROM master_gender
UNION ALL
SELECT dimension, id, [label] FROM ({{initial_sheets}})
