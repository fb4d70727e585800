-- uses: fact_provider_year, dim_provider, outlier_disclaimer
SELECT rendering_npi, source_year, provider_name, f.provider_specialty, f.provider_state,
       COLUMNS('^(payment|specialty_median|percentile_rank|relative_cost|robust_z)_.*beneficiary$'),
       outlier_methods_triggered_count,
       methodology_disclaimer: (FROM outlier_disclaimer)
FROM fact_provider_year f JOIN dim_provider USING (rendering_npi)
WHERE is_high_cost_outlier
