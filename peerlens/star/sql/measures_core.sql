-- uses: provider_year
SELECT grain: ['year_specialty', 'year', 'specialty', 'all'][grouping(source_year, provider_specialty) + 1],
       source_year, provider_specialty,
       total_payments: sum(provider_total_payment),
       total_services: sum(provider_total_services)::BIGINT,
       total_beneficiary_lines: sum(provider_total_beneficiaries)::BIGINT,
       total_submitted_charges: sum(provider_total_submitted_charge),
       total_allowed_amount: sum(provider_total_allowed_amount),
       provider_count: count(DISTINCT rendering_npi),
       payment_per_provider: total_payments / provider_count,
       payment_per_beneficiary: total_payments / nullif(total_beneficiary_lines, 0),
       payment_per_service: total_payments / nullif(total_services, 0),
       payment_to_allowed_ratio: total_payments / nullif(total_allowed_amount, 0)
FROM provider_year
GROUP BY CUBE (source_year, provider_specialty)
HAVING count() > 0
