-- uses: provider_year
SELECT geo_level: MAP {0: 'state', 1: 'division', 3: 'region', 7: 'all'}[
           grouping(census_region, census_division, state_name)],
       census_region, census_division, state_name,
       total_payments: sum(provider_total_payment),
       total_services: sum(provider_total_services)::BIGINT,
       total_beneficiary_lines: sum(provider_total_beneficiaries)::BIGINT,
       provider_count: count(DISTINCT rendering_npi),
       payment_per_provider: total_payments / provider_count,
       payment_per_beneficiary: total_payments / nullif(total_beneficiary_lines, 0)
FROM provider_year LEFT JOIN state_regions ON provider_state = state_code
GROUP BY ROLLUP (census_region, census_division, state_name)
HAVING count() > 0
