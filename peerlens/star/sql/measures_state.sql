-- uses: state_year
SELECT census_region, source_year,
       state_payments: sum(state_total_payment),
       state_provider_count: sum(provider_count)::BIGINT,
       state_share: avg(state_share_of_national_spend),
       state_payment_per_provider: state_payments / state_provider_count
FROM state_year LEFT JOIN state_regions ON provider_state = state_code
GROUP BY census_region, source_year
