SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM (SELECT word, CAST(count(*) AS BIGINT) AS count FROM (
    SELECT unnest(regexp_split_to_array(value, '[ \t\n\v\f\r]+')) AS word FROM log_text)
WHERE word <> '' GROUP BY word) QUALIFY rank <= 50 ORDER BY rank
