-- uses: analytical_row_counts, small_dimensions, dim_provider, dim_hcpcs, dim_geography, dim_model_metrics
SELECT table_name: unnest(tables).name, row_count: unnest(tables).rows
FROM (SELECT tables: [
    {name: 'dim_provider', rows: (SELECT count() FROM dim_provider)},
    ('dim_hcpcs', (SELECT count() FROM dim_hcpcs)),
    ('dim_geography', (SELECT count() FROM dim_geography)),
    ('dim_model_metrics', (SELECT count() FROM dim_model_metrics)),
    ('dim_year', (SELECT count() FROM small_dimensions WHERE table_name = 'dim_year')),
    ('dim_specialty', (SELECT count() FROM small_dimensions WHERE table_name = 'dim_specialty')),
    ('dim_place_of_service', (SELECT count() FROM small_dimensions WHERE table_name = 'dim_place_of_service')),
    ('fact_provider_year', (SELECT count() FROM provider_year)),
    ('fact_model_predictions', (SELECT count() FROM fact_model_predictions)),
    ('fact_provider_service_year', (SELECT count() FROM provider_service_latest)),
    ('fact_specialty_year', (SELECT count() FROM specialty_year)),
    ('fact_state_year', (SELECT count() FROM state_year)),
    ('fact_procedure_year', (SELECT count() FROM procedure_year)),
    ('fact_procedure_specialty_mix', (SELECT count() FROM procedure_specialty_mix))
])
