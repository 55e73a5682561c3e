SELECT word, CAST(count(*) AS BIGINT) AS count FROM (
    SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM log_text)
WHERE word <> '' GROUP BY word
