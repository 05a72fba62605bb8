SELECT *, TRY_CAST(
    CASE file_name WHEN 'vehicle-data.csv' THEN regexp_extract(line, '^ *([0-9]{1,18}),', 1)
                   WHEN 'tollplaza-data.tsv' THEN regexp_extract(line, '^ *([0-9]{1,18})\t', 1)
                   WHEN 'payment-data.txt' THEN regexp_extract(line, '^ *([0-9]{1,18}) ', 1)
    END AS BIGINT) AS record_no
FROM toll_lines
