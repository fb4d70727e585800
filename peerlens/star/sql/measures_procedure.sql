-- uses: procedure_year, dim_hcpcs
SELECT dim_hcpcs.is_drug_code, source_year,
       procedure_payments: sum(total_payment),
       procedure_services: sum(total_services)::BIGINT,
       procedure_provider_count: sum(provider_count)::BIGINT,
       procedure_payment_per_service: procedure_payments / nullif(procedure_services, 0)
FROM procedure_year JOIN dim_hcpcs USING (hcpcs_code)
GROUP BY dim_hcpcs.is_drug_code, source_year
