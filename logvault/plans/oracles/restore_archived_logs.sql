SELECT nullif(event_ts, '') AS event_ts, nullif(app_id, '') AS app_id, nullif(env, '') AS env, nullif(level, '') AS level,
    nullif(status_code, '') AS status_code, nullif(response_time_ms, '') AS response_time_ms,
    nullif(request_id, '') AS request_id, nullif(message, '') AS message, source_file
FROM app_logs
