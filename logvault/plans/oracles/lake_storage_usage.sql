WITH inv AS (
    SELECT path, NULLIF(regexp_extract(path, '/lake/([^/]+)/', 1), '') AS zone,
        CASE WHEN NULLIF(regexp_extract(path, '/lake/([^/]+)/', 1), '') IN ('raw', 'archive')
                  AND regexp_extract(path, '/lake/(?:raw|archive)/([^/]+)/', 1) <> ''
             THEN regexp_extract(path, '/lake/(?:raw|archive)/([^/]+)/', 1)
             WHEN contains(path, '/source_team=') THEN regexp_extract(path, '/source_team=([^/]*)/', 1) END AS team,
        NULLIF(array_to_string(list_filter(string_split(regexp_extract(path, '^(.*)/[^/]*$', 1), '/'), lambda x: contains(x, '=')), '/'), '')
            AS partition,
        length AS size_bytes, modification_time
    FROM (SELECT DISTINCT listed_at, path, length, modification_time, content FROM lake_files)
    WHERE listed_at = (SELECT max(listed_at) FROM lake_files) AND length > 0 AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '_') AND NOT starts_with(regexp_extract(path, '[^/]*$', 0), '.')
)
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, CAST(count(*) AS BIGINT) AS file_count,
    CAST(sum(size_bytes) AS BIGINT) AS total_bytes,
    CAST(count(*) FILTER (WHERE size_bytes < 134217728) AS BIGINT) AS small_file_count,
    CAST(3 * sum(size_bytes) AS BIGINT) AS replicated_bytes,
    3 * sum(size_bytes) / 5368709120.0 AS space_quota_used,
    count(*) / 50000.0 AS file_quota_used
FROM inv GROUP BY directory
