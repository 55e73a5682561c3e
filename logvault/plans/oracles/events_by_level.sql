SELECT level, CAST(count(*) AS BIGINT) AS count FROM app_logs GROUP BY level ORDER BY count DESC, level NULLS FIRST
