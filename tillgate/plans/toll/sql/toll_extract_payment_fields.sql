SELECT delivery_id, line_no,
       CASE WHEN len(fields) = 1 THEN line
            ELSE coalesce(array_to_string(fields[11:12], ','), '') END AS extracted
FROM (SELECT *, string_split_regex(line, ' +') AS fields FROM toll_lines)
WHERE file_name = 'payment-data.txt'
