SELECT delivery_id, line_no, line_text,
       fields: CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') THEN [
           if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
           FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
       ] END
FROM (
    SELECT delivery_id, line_no, line_text FROM delivery_lines WHERE line_text <> ''
    UNION ALL
    SELECT delivery_id, NULL, lower(header_line) FROM deliveries
)
