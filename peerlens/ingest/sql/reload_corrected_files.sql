-- uses: check_deliveries, reloaded_raw
WITH delivered AS (
    SELECT source_file,
           landings: count(),
           last_accepted: last(delivery_id ORDER BY landed_at, delivery_id) FILTER (status = 'ok')
    FROM deliveries JOIN check_deliveries USING (delivery_id)
    GROUP BY ALL
)
SELECT source_file,
       outcome: CASE WHEN landings IS NULL THEN 'untouched' WHEN last_accepted IS NULL THEN 'rejected'
                     WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'cleared' ELSE 'replaced' END,
       delivery_id: last_accepted,
       rows_before: coalesce(earlier, 0),
       rows_after: coalesce(later, 0)
FROM delivered
FULL JOIN (SELECT source_file, earlier: count() FROM raw_service_lines GROUP BY ALL) USING (source_file)
FULL JOIN (SELECT source_file, later: count() FROM reloaded_raw GROUP BY ALL) USING (source_file)
