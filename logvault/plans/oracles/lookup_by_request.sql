SELECT split_part(e.row_key, '#', 4) AS request_id, e.row_key, e.family, e.qualifier, max(e.version) AS version,
    max_by(e.value, (e.version, e.value)) AS value
FROM event_puts e
WHERE split_part(e.row_key, '#', 4) IN (SELECT split_part(value, '#', 4) FROM incident_puts
    WHERE family = 'links' AND qualifier = 'first_event_rowkey')
GROUP BY e.row_key, e.family, e.qualifier
