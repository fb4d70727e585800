-- uses: fact_provider_year
SELECT grain: ['year_specialty_state', 'year_specialty', 'year_state', 'year', 'specialty_state', 'specialty', 'state',
               'all'][1 + grouping(source_year, provider_specialty, provider_state)],
       source_year, provider_specialty, provider_state,
       provider_years: count(),
       provider_count: count(DISTINCT rendering_npi),
       benchmarkable_provider_count: count(DISTINCT rendering_npi) FILTER (benchmark_reliable),
       high_cost_provider_count: count(DISTINCT rendering_npi) FILTER (is_high_cost_outlier)
FROM fact_provider_year
GROUP BY CUBE (source_year, provider_specialty, provider_state)
HAVING count() > 0
