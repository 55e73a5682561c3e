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
), valid AS (
    SELECT t.*, response_time_ms > (SELECT min(max_response_time_ms) FROM app_sla s WHERE s.app_id = t.app_id) AS sla_breached
    FROM typed t
    WHERE event_timestamp IS NOT NULL AND status_code IS NOT NULL AND response_time_ms IS NOT NULL
        AND app_id IN (SELECT app_id FROM app_reference WHERE app_id IS NOT NULL AND app_name IS NOT NULL)
), versions AS (
    SELECT row_key, family, qualifier, version, max(value) AS value FROM incident_puts
    WHERE family IN ('identity', 'state', 'links', 'audit') GROUP BY ALL
), cells AS (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS n FROM versions
    QUALIFY n <= CASE WHEN family IN ('state', 'audit') THEN 5 ELSE 1 END
), incidents AS (
    SELECT row_key, max(value) FILTER (WHERE n = 1 AND family = 'identity' AND qualifier = 'app_id') AS app_id,
        max(value) FILTER (WHERE n = 1 AND family = 'state' AND qualifier = 'status') AS status, min(version) AS opened_at_ms,
        max(version) FILTER (WHERE n = 1 AND family = 'state' AND qualifier = 'status' AND value = 'RESOLVED') AS resolved_at_ms
    FROM cells GROUP BY row_key
)
SELECT row_key, i.app_id, status, opened_at_ms, resolved_at_ms, count(v.event_timestamp) AS event_count,
    count(*) FILTER (WHERE v.level = 'ERROR') AS error_count, count(*) FILTER (WHERE sla_breached) AS sla_breach_count,
    max(v.response_time_ms) AS max_response_time_ms
FROM incidents i LEFT JOIN valid v ON v.app_id = i.app_id AND epoch_us(v.event_timestamp) >= opened_at_ms * 1000
    AND (resolved_at_ms IS NULL OR epoch_us(v.event_timestamp) <= resolved_at_ms * 1000)
GROUP BY ALL
