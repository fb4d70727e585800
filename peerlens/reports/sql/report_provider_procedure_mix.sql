-- uses: provider_service_latest, dim_provider, dim_hcpcs
SELECT rendering_npi, provider_name,
       payment_rank: (row_number() OVER (
           PARTITION BY rendering_npi ORDER BY service_line_payments DESC NULLS LAST, hcpcs_code))::INT,
       hcpcs_code, hcpcs_description, service_line_payments
FROM (SELECT rendering_npi, hcpcs_code, service_line_payments: sum(est_total_payment)
      FROM provider_service_latest GROUP BY ALL)
JOIN dim_provider USING (rendering_npi)
JOIN dim_hcpcs USING (hcpcs_code)
QUALIFY payment_rank <= 10
