SELECT word, CAST(count(*) AS BIGINT) AS count FROM (
    SELECT unnest(regexp_split_to_array(value, '[\t\n\v\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+')) AS word FROM log_text)
WHERE word <> '' GROUP BY word
