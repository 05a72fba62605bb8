SELECT delivery_id, line_no, array_to_string(string_split(line, ',')[1:4], ',') AS extracted
FROM toll_lines WHERE file_name = 'vehicle-data.csv'
