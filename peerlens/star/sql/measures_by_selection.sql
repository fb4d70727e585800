-- uses: chosen_values, fact_provider_year, dim_provider, specialty_year, state_year, procedure_year
-- uses: provider_service_latest, procedure_specialty_mix
SELECT selection_id, providers.*,
       specialty_payments: (
           SELECT sum(specialty_total_payment) FROM specialty_year
           WHERE (source_years IS NULL OR source_year IN source_years)
             AND (specialties IS NULL OR provider_specialty IN specialties)),
       state_payments: (
           SELECT sum(state_total_payment) FROM state_year LEFT JOIN state_regions ON provider_state = state_code
           WHERE (source_years IS NULL OR source_year IN source_years)
             AND (states IS NULL OR state_code IN states)
             AND (regions IS NULL OR census_region IN regions)),
       procedure_payments: (
           SELECT sum(total_payment) FROM procedure_year
           WHERE (source_years IS NULL OR source_year IN source_years)
             AND (hcpcs_codes IS NULL OR hcpcs_code IN hcpcs_codes)),
       service_line_payments: (
           SELECT sum(est_total_payment) FROM provider_service_latest JOIN dim_provider USING (rendering_npi)
           WHERE (source_years IS NULL OR source_year IN source_years)
             AND (provider_names IS NULL OR provider_name IN provider_names)
             AND (hcpcs_codes IS NULL OR hcpcs_code IN hcpcs_codes)),
       mix_payments: (
           SELECT sum(total_payment) FROM procedure_specialty_mix
           WHERE (source_years IS NULL OR source_year IN source_years)
             AND (specialties IS NULL OR provider_specialty IN specialties)
             AND (hcpcs_codes IS NULL OR hcpcs_code IN hcpcs_codes))
FROM chosen_values, LATERAL (
    SELECT total_payments: sum(provider_total_payment),
           provider_count: count(DISTINCT rendering_npi),
           high_cost_provider_count: count(DISTINCT if(is_high_cost_outlier, rendering_npi, NULL))
    FROM fact_provider_year f
    JOIN dim_provider USING (rendering_npi)
    LEFT JOIN state_regions ON f.provider_state = state_code
    WHERE (source_years IS NULL OR source_year IN source_years)
      AND (specialties IS NULL OR f.provider_specialty IN specialties)
      AND (states IS NULL OR state_code IN states)
      AND (regions IS NULL OR census_region IN regions)
      AND (provider_names IS NULL OR provider_name IN provider_names)
) providers
