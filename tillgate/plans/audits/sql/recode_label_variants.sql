WITH labels AS (
    SELECT dimension, label, count(*) AS row_count,
           translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered
    FROM ({{fact_labels}}) WHERE label IS NOT NULL GROUP BY dimension, label
)
SELECT dimension, label,
       first_value(label) OVER (
           PARTITION BY dimension,
                        trim(regexp_replace(replace(lowered, '&', 'and'), ' +', ' ', 'g'), ' ')
           ORDER BY row_count DESC, label) AS recode_to,
       row_count
FROM labels
