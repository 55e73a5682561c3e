WITH timed AS (
    SELECT app_id, level, source_file, CASE WHEN regexp_full_match(event_ts, '([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?') THEN timezone('UTC', try_strptime(
        regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 1) || '-' || regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 2) || '-' || regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 3) || ' '
        || coalesce(nullif(regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 4), ''), '00') || ':' || coalesce(nullif(regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 5), ''), '00') || ':'
        || coalesce(nullif(regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 6), ''), '00') || '.' || rpad(substr(coalesce(nullif(regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 7), ''), '.0'), 2, 6), 6, '0')
        || ' ' || CASE WHEN regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 8) IN ('', 'Z') THEN '+00:00' ELSE regexp_extract(event_ts, '^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})?$', 8) END,
        '%Y-%m-%d %H:%M:%S.%f %z')) END AS event_timestamp
    FROM app_logs
)
SELECT app_id, CAST(event_timestamp AS DATE) AS event_date, source_file, count(*) AS row_count,
    count(*) FILTER (WHERE level = 'ERROR') AS error_count,
    min(event_timestamp) AS first_event_timestamp, max(event_timestamp) AS last_event_timestamp
FROM timed GROUP BY ALL
