-- uses: chosen_values, dim_provider, specialty_year, state_year, procedure_year
SELECT selection_id, page: 'provider', source_year, total_payments: sum(provider_total_payment)
FROM provider_year
JOIN dim_provider USING (rendering_npi)
JOIN chosen_values ON provider_names IS NULL OR dim_provider.provider_name IN provider_names
GROUP BY ALL
UNION ALL
SELECT selection_id, 'specialty', source_year, sum(specialty_total_payment)
FROM specialty_year JOIN chosen_values ON specialties IS NULL OR provider_specialty IN specialties
GROUP BY ALL
UNION ALL
SELECT selection_id, 'geography', source_year, sum(state_total_payment)
FROM state_year
LEFT JOIN state_regions ON provider_state = state_code
JOIN chosen_values ON regions IS NULL OR census_region IN regions
GROUP BY ALL
UNION ALL
SELECT selection_id, 'procedure', source_year, sum(total_payment)
FROM procedure_year JOIN chosen_values ON hcpcs_codes IS NULL OR hcpcs_code IN hcpcs_codes
GROUP BY ALL
