-- uses: chosen_values, fact_provider_year, dim_provider, specialty_year, state_year, provider_service_latest
SELECT selection_id, unnest([
    {page: 'provider', card: 'avg_percentile_rank', figure: mean_rank},
    {page: 'provider', card: 'avg_relative_cost_ratio', figure: mean_ratio},
    {page: 'specialty', card: 'total_payments', figure: specialty_payments},
    {page: 'geography', card: 'total_payments', figure: state_payments},
    {page: 'geography', card: 'provider_count', figure: state_providers},
    {page: 'outliers', card: 'benchmarkable_provider_count', figure: benchmarkable},
    {page: 'outliers', card: 'high_cost_provider_count', figure: high_cost},
    {page: 'outliers', card: 'high_cost_provider_rate', figure: high_cost / nullif(benchmarkable, 0)},
    {page: 'procedure', card: 'distinct_procedures', figure: procedures}
], recursive := true)
FROM chosen_values, LATERAL (
    SELECT mean_rank: avg(percentile_rank_payment_per_beneficiary), mean_ratio: avg(relative_cost_ratio_beneficiary)
    FROM fact_provider_year JOIN dim_provider USING (rendering_npi)
    WHERE provider_names IS NULL OR provider_name IN provider_names
), LATERAL (
    SELECT specialty_payments: sum(specialty_total_payment)
    FROM specialty_year WHERE specialties IS NULL OR provider_specialty IN specialties
), LATERAL (
    SELECT state_payments: sum(state_total_payment), state_providers: sum(provider_count)
    FROM state_year LEFT JOIN state_regions ON provider_state = state_code
    WHERE regions IS NULL OR census_region IN regions
), LATERAL (
    SELECT benchmarkable: count(DISTINCT if(benchmark_reliable, rendering_npi, NULL)),
           high_cost: count(DISTINCT if(is_high_cost_outlier, rendering_npi, NULL))
    FROM fact_provider_year WHERE specialties IS NULL OR provider_specialty IN specialties
), LATERAL (
    SELECT procedures: count(DISTINCT hcpcs_code)
    FROM provider_service_latest WHERE hcpcs_codes IS NULL OR hcpcs_code IN hcpcs_codes
)
