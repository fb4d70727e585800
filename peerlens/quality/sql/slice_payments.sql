-- uses: specialty_year, state_year, procedure_year
SELECT slice_kind: 'specialty', slice_key: provider_specialty, source_year, payment: specialty_total_payment
FROM specialty_year
UNION ALL SELECT 'state', provider_state, source_year, state_total_payment FROM state_year
UNION ALL SELECT 'procedure', hcpcs_code, source_year, total_payment FROM procedure_year
