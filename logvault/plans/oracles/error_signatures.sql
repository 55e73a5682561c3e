WITH typed AS (
    SELECT event_ts, app_id, env, level,
        CASE WHEN regexp_full_match(status_code, '[+-]?[0-9]+') THEN TRY_CAST(status_code AS INTEGER) END AS status_code,
        CASE WHEN regexp_full_match(response_time_ms, '[+-]?[0-9]+') THEN TRY_CAST(response_time_ms AS INTEGER) END
            AS response_time_ms,
        request_id, message, source_file,
        NULLIF(regexp_extract(source_file, '/raw/([^/]+)/application_logs/', 1), '') AS source_team,
        CASE WHEN regexp_full_match(event_ts, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN timezone('UTC', try_strptime(
        regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || '-' || regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) || '-' || regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) || ' '
        || coalesce(nullif(regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '00') || ':'
        || coalesce(nullif(regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 6), ''), '00') || '.' || rpad(substr(coalesce(nullif(regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), ''), '.0'), 2, 6), 6, '0')
        || ' ' || CASE WHEN regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 8) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 8) END,
        '%Y-%m-%d %H:%M:%S.%f %z')) END AS event_timestamp,
        CAST(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 1) || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 2), 2, '0') || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 3), 2, '0') AS DATE) AS landing_date
    FROM app_logs
)
SELECT t.app_id, regexp_replace(regexp_extract(message, '^[^\n\r]*'), '[0-9]+', '#', 'g') AS signature,
    count(*) AS error_count, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen
FROM typed t WHERE level = 'ERROR' GROUP BY ALL
