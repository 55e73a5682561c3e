SELECT '2026-01-26T02:00:00Z' AS check_ts, 'row_count_raw' AS check_name,
    'raw_application_logs' AS table_name,
    'source_team=' || source_team || '/year=' || year || '/month=' || month || '/day=' || day AS partition_filter,
    CAST(count(*) AS BIGINT) AS row_count, 'OK' AS status, CAST(NULL AS VARCHAR) AS comment,
    '2026-01-26' AS check_date
FROM (SELECT NULLIF(regexp_extract(source_file, '/raw/([^/]+)/application_logs/', 1), '') AS source_team, regexp_extract(source_file, '/year=([0-9]{4})/', 1) AS year, lpad(regexp_extract(source_file, '/month=([0-9]{1,2})/', 1), 2, '0') AS month, lpad(regexp_extract(source_file, '/day=([0-9]{1,2})/', 1), 2, '0') AS day FROM app_logs) GROUP BY source_team, year, month, day
