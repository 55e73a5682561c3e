WITH retained AS (
    SELECT row_key, family, qualifier, version, value FROM (
        SELECT row_key, family, qualifier, version, max(value) AS value,
            row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS r
        FROM audit_puts WHERE family IN ('proof', 'quality', 'lineage') GROUP BY row_key, family, qualifier, version)
    WHERE r <= CASE family WHEN 'proof' THEN 1 WHEN 'quality' THEN 3 WHEN 'lineage' THEN 1 END
), current AS (
    SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value
    FROM retained GROUP BY row_key, family, qualifier
)
SELECT row_key, try_strptime(split_part(row_key, '#', 1), '%Y%m%d')::DATE AS control_date,
    split_part(row_key, '#', 2) AS control_name, split_part(row_key, '#', 3) AS app_id, split_part(row_key, '#', 4) AS run_id,
    arg_max(value, version) FILTER (WHERE family = 'proof' AND qualifier = 'hdfs_path') AS hdfs_path, arg_max(value, version) FILTER (WHERE family = 'proof' AND qualifier = 'format') AS format,
    CASE WHEN regexp_full_match(arg_max(value, version) FILTER (WHERE family = 'quality' AND qualifier = 'row_count'), '[+-]?[0-9]+') THEN TRY_CAST(arg_max(value, version) FILTER (WHERE family = 'quality' AND qualifier = 'row_count') AS BIGINT) END AS row_count,
    arg_max(value, version) FILTER (WHERE family = 'quality' AND qualifier = 'status') AS status, arg_max(value, version) FILTER (WHERE family = 'lineage' AND qualifier = 'spark_application_id') AS spark_application_id,
    arg_max(value, version) FILTER (WHERE family = 'lineage' AND qualifier = 'source_path') AS source_path
FROM current GROUP BY row_key
