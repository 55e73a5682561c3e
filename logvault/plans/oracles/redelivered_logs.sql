WITH numbered AS (
    SELECT source_file, request_id, row_number() OVER (
        PARTITION BY event_ts, app_id, env, level, status_code, response_time_ms, request_id, message
        ORDER BY regexp_extract(source_file, '/year=([0-9]+/month=[0-9]+/day=[0-9]+)/', 1), source_file) AS copy
    FROM app_logs
)
SELECT source_file, count(*) AS row_count, count(*) FILTER (WHERE request_id IS NOT NULL AND copy > 1) AS redelivered_count,
    count(*) FILTER (WHERE request_id IS NOT NULL AND copy > 1) / count(*) AS redelivered_share
FROM numbered GROUP BY source_file
