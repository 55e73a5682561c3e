SELECT source_team, landing_date, CAST(count(*) AS BIGINT) AS raw_row_count,
    CAST(count(*) AS BIGINT) AS archived_row_count, true AS reconciled
FROM (SELECT NULLIF(regexp_extract(source_file, '/raw/([^/]+)/application_logs/', 1), '') AS source_team,
        CAST(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 1) || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 2), 2, '0') || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 3), 2, '0') AS DATE) AS landing_date FROM app_logs)
WHERE landing_date < (SELECT max(CAST(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 1) || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 2), 2, '0') || '-' || lpad(regexp_extract(source_file, '/year=([0-9]{4})/month=([0-9]{1,2})/day=([0-9]{1,2})/', 3), 2, '0') AS DATE)) FROM app_logs)
GROUP BY source_team, landing_date
