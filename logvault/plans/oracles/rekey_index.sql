SELECT regexp_extract(row_key, '^([^#]*)#([^#]*)#([^#]*)#(.*)$', 4) || '#' || regexp_extract(row_key, '^([^#]*)#([^#]*)#([^#]*)#(.*)$', 1)
        || '#' || regexp_extract(row_key, '^([^#]*)#([^#]*)#([^#]*)#(.*)$', 2) || '#' || regexp_extract(row_key, '^([^#]*)#([^#]*)#([^#]*)#(.*)$', 3) AS index_key,
    row_key AS main_row_key, regexp_extract(row_key, '^([^#]*)#([^#]*)#([^#]*)#(.*)$', 4) AS request_id
FROM (SELECT DISTINCT row_key FROM event_puts) WHERE regexp_full_match(row_key, '([^#]*)#([^#]*)#([^#]*)#(.*)')
