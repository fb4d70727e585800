WITH contents AS (
    SELECT delivery_id, lines: count(), body: string_agg(line_text || chr(10), '' ORDER BY line_no)
    FROM delivery_lines
    GROUP BY ALL
),
files AS (
    SELECT *, source_file: string_split(file_path, '/')[-1], content: concat(header_line || chr(10), body)
    FROM deliveries LEFT JOIN contents USING (delivery_id)
)
SELECT source_file, delivery_id, source_year, file_path, landed_at, resumed,
       file_size_bytes: strlen(content),
       sha256: sha256(content),
       row_count: greatest(coalesce(lines, 0) - (header_line IS NULL)::INT, 0)
FROM files
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY landed_at DESC, delivery_id DESC) = 1
