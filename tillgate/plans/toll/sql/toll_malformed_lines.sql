WITH formats (file_name, pattern, needed) AS (
    VALUES ('vehicle-data.csv', ',', 4), ('tollplaza-data.tsv', '\t', 7),
           ('payment-data.txt', ' +', 12)
)
SELECT delivery_id, file_name, line_no,
       CASE WHEN len(fields) = 1 THEN 'no_delimiter'
            WHEN len(fields) < needed THEN 'too_few_fields'
            WHEN needed = 4 AND contains(line, '"') THEN 'quoted'
            WHEN needed = 7 AND regexp_matches(fields[5] || fields[6] || fields[7], '[ ,]')
              OR needed = 12 AND contains(fields[11] || fields[12], ',') THEN 'value_splits'
       END AS reason,
       len(fields)::INT AS field_count, line
FROM (SELECT *, string_split_regex(line, pattern) AS fields
      FROM toll_lines JOIN formats USING (file_name))
WHERE reason IS NOT NULL
