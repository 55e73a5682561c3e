SELECT app_id, CAST(count(*) AS BIGINT) AS count FROM app_logs GROUP BY app_id ORDER BY count DESC, app_id NULLS FIRST
