-- uses: service_lines
SELECT source_year,
       near_threshold_lines: count() FILTER (is_near_suppression_threshold),
       total_lines: count(),
       pct: floor(10000 * near_threshold_lines / total_lines + 0.5) / 100
FROM service_lines
GROUP BY source_year
