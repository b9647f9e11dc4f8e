WITH
headers AS (
    SELECT file_name, regexp_replace(arg_min(raw_text, record_id), '^\x{FEFF}', '') AS header
    FROM export_records
    WHERE record_no = 0
    GROUP BY ALL
)
SELECT file_name,
       row_number() OVER (PARTITION BY file_name ORDER BY record_no, record_id) AS position,
       header, raw_text, count(*) OVER (PARTITION BY file_name) AS data_records
FROM export_records LEFT JOIN headers USING (file_name)
WHERE record_no > 0
QUALIFY position <= 5
