-- uses: fact_provider_year, outlier_disclaimer
SELECT grain: ['specialty', 'year', 'all'][grouping(provider_specialty, source_year)],
       provider_specialty, source_year,
       benchmarkable_provider_count: count(DISTINCT if(benchmark_reliable, rendering_npi, NULL)),
       high_cost_provider_count: count(DISTINCT if(is_high_cost_outlier, rendering_npi, NULL)),
       high_cost_provider_rate: high_cost_provider_count / nullif(benchmarkable_provider_count, 0),
       methodology_disclaimer: (FROM outlier_disclaimer)
FROM fact_provider_year
GROUP BY GROUPING SETS (provider_specialty, source_year, ())
HAVING count() > 0
