-- uses: check_deliveries, loaded_rows
SELECT * FROM raw_service_lines WHERE source_file NOT IN (SELECT source_file FROM check_deliveries WHERE status = 'ok')
UNION ALL BY NAME
SELECT * EXCLUDE (delivery_id) FROM loaded_rows
