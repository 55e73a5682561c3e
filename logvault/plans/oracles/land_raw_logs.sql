SELECT event_ts, app_id, env, level, status_code, response_time_ms, request_id, message, NULLIF(regexp_extract(source_file, '/raw/([^/]+)/application_logs/', 1), '') AS source_team, regexp_extract(source_file, '/year=([0-9]{4})/', 1) AS year, lpad(regexp_extract(source_file, '/month=([0-9]{1,2})/', 1), 2, '0') AS month, lpad(regexp_extract(source_file, '/day=([0-9]{1,2})/', 1), 2, '0') AS day
FROM app_logs
