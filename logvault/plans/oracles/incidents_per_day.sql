SELECT incident_date, CAST(count(DISTINCT row_key) AS BIGINT) AS incident_count FROM (
    SELECT row_key, try_strptime(split_part(row_key, '#', 2), '%Y%m%d')::DATE AS incident_date FROM incident_puts)
WHERE incident_date IS NOT NULL GROUP BY incident_date
