WITH retained AS (
    SELECT row_key, version, value FROM (
        SELECT row_key, version, max(value) AS value,
            row_number() OVER (PARTITION BY row_key ORDER BY version DESC) AS r
        FROM incident_puts WHERE family = 'state' AND qualifier = 'status' GROUP BY row_key, version)
    WHERE r <= 5
), times AS (
    SELECT row_key, min(version) FILTER (WHERE value = 'OPEN') AS opened_at_ms,
        min(version) FILTER (WHERE value = 'RESOLVED') AS resolved_at_ms
    FROM retained GROUP BY row_key
)
SELECT row_key, split_part(row_key, '#', 3) AS incident_id,
    try_strptime(split_part(row_key, '#', 2), '%Y%m%d')::DATE AS incident_date,
    opened_at_ms, resolved_at_ms,
    CASE WHEN resolved_at_ms - opened_at_ms >= 0 THEN resolved_at_ms - opened_at_ms END AS resolution_ms
FROM times
