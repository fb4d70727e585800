-- uses: chosen_values, procedure_specialty_mix
SELECT selection_id, provider_specialty, mix_payments: sum(total_payment)
FROM procedure_specialty_mix JOIN chosen_values ON hcpcs_codes IS NULL OR hcpcs_code IN hcpcs_codes
GROUP BY ALL
