SELECT app_id, CAST(count(*) AS BIGINT) AS error_count FROM (SELECT * FROM app_logs WHERE CAST(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 1) || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 2), 2, '0') || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 3), 2, '0') AS DATE) = (SELECT min(CAST(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 1) || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 2), 2, '0') || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 3), 2, '0') AS DATE)) FROM app_logs)) WHERE level = 'ERROR' GROUP BY app_id ORDER BY error_count DESC, app_id NULLS FIRST
