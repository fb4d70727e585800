-- uses: check_deliveries
SELECT delivery_id, source_file, source_year, status,
       data_lines: if(bad_lines IS NULL, NULL, checked.data_lines),
       bad_lines,
       loaded: status = 'ok'
           AND row_number() OVER (PARTITION BY source_file, status ORDER BY landed_at DESC, delivery_id DESC) = 1,
       rows_loaded: if(loaded, checked.data_lines, 0)
FROM deliveries JOIN check_deliveries checked USING (delivery_id)
