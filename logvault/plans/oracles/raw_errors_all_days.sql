SELECT app_id, CAST(count(*) AS BIGINT) AS error_count FROM app_logs WHERE level = 'ERROR' GROUP BY app_id ORDER BY error_count DESC, app_id NULLS FIRST
