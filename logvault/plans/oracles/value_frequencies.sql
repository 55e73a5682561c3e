SELECT level AS value, CAST(count(*) AS BIGINT) AS count,
    count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM app_logs) AS share
FROM app_logs GROUP BY level
