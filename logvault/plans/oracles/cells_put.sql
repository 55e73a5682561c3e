WITH retained AS (
    SELECT row_key, family, qualifier, version, value FROM (
        SELECT row_key, family, qualifier, version, max(value) AS value,
            row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r
        FROM incident_puts WHERE family IN ('identity', 'state', 'links', 'audit') GROUP BY row_key, family, qualifier, version)
    WHERE r <= CASE family WHEN 'identity' THEN 1 WHEN 'state' THEN 5 WHEN 'links' THEN 1 WHEN 'audit' THEN 5 END
), current AS (
    SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
    FROM retained GROUP BY row_key, family, qualifier
)
SELECT row_key, family, qualifier, version, value FROM retained
