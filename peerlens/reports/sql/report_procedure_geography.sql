-- uses: provider_service_latest, dim_provider
SELECT hcpcs_code, state_code, state_name, service_line_payments: sum(est_total_payment)
FROM provider_service_latest
JOIN dim_provider USING (rendering_npi)
LEFT JOIN state_regions ON provider_state = state_code
GROUP BY ALL
