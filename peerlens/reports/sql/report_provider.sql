-- uses: fact_provider_year, dim_provider
SELECT rendering_npi, provider_name, f.provider_specialty, f.provider_state,
       total_payments: sum(provider_total_payment),
       total_services: sum(provider_total_services)::BIGINT,
       total_beneficiary_lines: sum(provider_total_beneficiaries)::BIGINT,
       payment_per_service: total_payments / nullif(total_services, 0),
       payment_per_beneficiary: total_payments / nullif(total_beneficiary_lines, 0),
       avg_percentile_rank: avg(percentile_rank_payment_per_beneficiary),
       avg_relative_cost_ratio: avg(relative_cost_ratio_beneficiary)
FROM fact_provider_year f JOIN dim_provider USING (rendering_npi)
GROUP BY rendering_npi, provider_name, f.provider_specialty, f.provider_state
