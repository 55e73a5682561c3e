WITH retained AS (
    SELECT row_key, family, qualifier, version, value FROM (
        SELECT row_key, family, qualifier, version, max(value) AS value,
            row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r
        FROM event_puts WHERE family IN ('event', 'tech', 'audit') GROUP BY row_key, family, qualifier, version)
    WHERE r <= CASE family WHEN 'event' THEN 1 WHEN 'tech' THEN 1 WHEN 'audit' THEN 3 END
), current AS (
    SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
    FROM retained GROUP BY row_key, family, qualifier
)
SELECT row_key, version, value FROM current WHERE row_key IN (SELECT DISTINCT value FROM incident_puts WHERE family = 'links' AND qualifier = 'first_event_rowkey') AND family = 'event' AND qualifier = 'level'
