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
), enriched AS (
    SELECT t.event_ts, t.app_id, t.env, t.level, t.status_code, t.response_time_ms, t.request_id, t.message,
        t.source_file, t.source_team, t.event_timestamp,
        CAST(t.event_timestamp AS DATE) AS event_date, CAST(hour(t.event_timestamp) AS INTEGER) AS event_hour,
        t.level = 'ERROR' AS is_error, t.level = 'WARN' AS is_warning,
        CASE WHEN t.response_time_ms < 300 THEN 'fast' WHEN t.response_time_ms < 1000 THEN 'medium' ELSE 'slow' END
            AS latency_bucket,
        a.app_name, a.owner_team, a.criticality, a.business_domain, s.max_response_time_ms, s.sla_level,
        t.response_time_ms > s.max_response_time_ms AS sla_breached,
        t.landing_date
    FROM typed t
    LEFT JOIN app_reference a ON t.app_id = a.app_id
    LEFT JOIN app_sla s ON t.app_id = s.app_id
), valid AS (
    SELECT * FROM enriched
    WHERE event_timestamp IS NOT NULL AND app_id IS NOT NULL AND status_code IS NOT NULL
        AND response_time_ms IS NOT NULL AND app_name IS NOT NULL
)
SELECT event_date, app_id, max(landing_date) AS last_landing_date
FROM valid
WHERE NOT EXISTS (SELECT 1 FROM audit_puts p WHERE p.family = 'proof' AND p.qualifier = 'hdfs_path'
    AND p.row_key LIKE '%#%' AND left(p.row_key, length(p.row_key) - strpos(reverse(p.row_key), '#')) = strftime(event_date, '%Y%m%d') || '#daily_app_metrics#' || app_id)
GROUP BY event_date, app_id
