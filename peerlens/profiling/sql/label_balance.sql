-- uses: high_cost_features
SELECT *, pct: floor(10000 * row_count / sum(row_count) OVER (PARTITION BY source_year) + 0.5) / 100
FROM (SELECT source_year, is_high_cost_p90, row_count: count() FROM high_cost_features GROUP BY ALL)
