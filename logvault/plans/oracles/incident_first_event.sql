WITH retained AS (
    SELECT row_key, family, qualifier, version, value FROM (
        SELECT row_key, family, qualifier, version, max(value) AS value,
            row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r
        FROM incident_puts WHERE family IN ('identity', 'state', 'links', 'audit') GROUP BY row_key, family, qualifier, version)
    WHERE r <= CASE family WHEN 'identity' THEN 1 WHEN 'state' THEN 5 WHEN 'links' THEN 1 WHEN 'audit' THEN 5 END
), current AS (
    SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
    FROM retained GROUP BY row_key, family, qualifier
), state AS (
    SELECT row_key, split_part(row_key, '#', 3) AS incident_id, try_strptime(split_part(row_key, '#', 2), '%Y%m%d')::DATE AS incident_date,
        arg_max(value, version) FILTER (WHERE family = 'identity' AND qualifier = 'app_id') AS app_id, arg_max(value, version) FILTER (WHERE family = 'identity' AND qualifier = 'criticality') AS criticality,
        arg_max(value, version) FILTER (WHERE family = 'state' AND qualifier = 'status') AS status, arg_max(value, version) FILTER (WHERE family = 'state' AND qualifier = 'owner_team') AS owner_team,
        arg_max(value, version) FILTER (WHERE family = 'links' AND qualifier = 'first_event_rowkey') AS first_event_rowkey, arg_max(value, version) FILTER (WHERE family = 'links' AND qualifier = 'hdfs_evidence_path') AS hdfs_evidence_path,
        arg_max(value, version) FILTER (WHERE family = 'audit' AND qualifier = 'last_update_reason') AS last_update_reason, max(version) AS updated_at_ms
    FROM current GROUP BY row_key
), ev_retained AS (
    SELECT row_key, family, qualifier, version, value FROM (
        SELECT row_key, family, qualifier, version, max(value) AS value,
            row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r
        FROM event_puts WHERE family IN ('event', 'tech', 'audit') GROUP BY row_key, family, qualifier, version)
    WHERE r <= CASE family WHEN 'event' THEN 1 WHEN 'tech' THEN 1 WHEN 'audit' THEN 3 END
), ev_current AS (
    SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
    FROM ev_retained GROUP BY row_key, family, qualifier
),
events AS (
    SELECT row_key, arg_max(value, version) FILTER (WHERE family = 'event' AND qualifier = 'level') AS level, arg_max(value, version) FILTER (WHERE family = 'event' AND qualifier = 'status_code') AS status_code,
        arg_max(value, version) FILTER (WHERE family = 'event' AND qualifier = 'response_time_ms') AS response_time_ms, arg_max(value, version) FILTER (WHERE family = 'tech' AND qualifier = 'source_team') AS source_team
    FROM ev_current GROUP BY row_key
)
SELECT s.row_key AS incident_row_key, s.first_event_rowkey AS event_row_key,
    CASE WHEN s.first_event_rowkey IS NULL THEN NULL ELSE e.row_key IS NOT NULL END AS event_found,
    e.level, e.status_code, e.response_time_ms, e.source_team
FROM state s LEFT JOIN events e ON s.first_event_rowkey = e.row_key
