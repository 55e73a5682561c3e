SELECT check_ts, check_name, table_name, partition_filter, row_count, status, comment, check_date
FROM audit_checks WHERE check_date = (SELECT min(check_date) FROM audit_checks)
