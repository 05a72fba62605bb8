WITH cleaned AS (
    SELECT * REPLACE (replace({{upper_cased_line}}, chr(13), '') AS line) FROM toll_lines
    WHERE file_name IN ('vehicle-data.csv', 'tollplaza-data.tsv', 'payment-data.txt')
), fields AS (
    SELECT delivery_id, line_no,
           string_split(min(line) FILTER (file_name = 'vehicle-data.csv'), ',') AS v,
           string_split(min(line) FILTER (file_name = 'tollplaza-data.tsv'), chr(9)) AS p,
           string_split_regex(min(line) FILTER (file_name = 'payment-data.txt'), ' +') AS m
    FROM cleaned GROUP BY delivery_id, line_no
)
SELECT delivery_id, line_no,
       CASE WHEN regexp_full_match(v[1], '[0-9]{1,18}') THEN v[1]::BIGINT END AS record_no,
       CASE WHEN regexp_full_match(
                v[2], '(MON|TUE|WED|THU|FRI|SAT|SUN) [A-Z]{3}  ?\d\d? \d\d:\d\d:[0-5]\d \d{4}')
                 AND NOT ends_with(v[2], '0000')
            THEN try_strptime(v[2][5:], '%b %d %H:%M:%S %Y') END AS passed_at,
       nullif(v[3], '') AS vehicle_no, nullif(v[4], '') AS vehicle_type,
       CASE WHEN regexp_full_match(p[5], '[0-9]{1,18}') THEN p[5]::BIGINT END AS axles,
       CASE WHEN regexp_full_match(p[6], '[0-9]{1,18}') THEN p[6]::BIGINT END AS plaza_id,
       nullif(p[7], '') AS plaza_code,
       nullif(m[11], '') AS payment_code, nullif(m[12], '') AS vehicle_code
FROM fields
