SELECT delivery_id, line_no,
       translate(CASE WHEN len(fields) = 1 THEN line
                      ELSE coalesce(array_to_string(fields[5:7], ','), '') END,
                 ' ' || chr(13), ',') AS extracted
FROM (SELECT *, string_split(line, chr(9)) AS fields FROM toll_lines)
WHERE file_name = 'tollplaza-data.tsv'
