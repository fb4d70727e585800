-- uses: check_deliveries
WITH requested AS (
    SELECT r.source_year, source_vintage: regexp_replace(string_split(csv_location, '/')[-1], '\.[^.]*$', '')
    FROM unnest([2016, 2017, 2020, 2021, 2022, 2023, 2024]) r(source_year)
    LEFT JOIN source_catalog USING (source_year)
),
considered AS (
    SELECT source_year, data_lines,
           accepted: status = 'ok',
           survives: accepted AND row_number() OVER (
               PARTITION BY source_file, status ORDER BY source_year DESC, landed_at DESC, delivery_id DESC) = 1
    FROM deliveries JOIN check_deliveries USING (delivery_id)
    WHERE source_year IN (SELECT source_year FROM requested WHERE source_vintage IS NOT NULL)
)
SELECT source_year,
       status: CASE WHEN source_vintage IS NULL THEN 'unknown_year'
                    WHEN bool_or(accepted) THEN 'loaded' ELSE 'nothing_loaded' END,
       source_vintage,
       deliveries_accepted: count() FILTER (accepted),
       deliveries_rejected: count() FILTER (NOT accepted),
       files_with_rows: count() FILTER (survives AND data_lines > 0),
       rows_loaded: coalesce(sum(data_lines) FILTER (survives), 0)::BIGINT
FROM requested LEFT JOIN considered USING (source_year)
GROUP BY source_year, source_vintage
