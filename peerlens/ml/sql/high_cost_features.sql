-- uses: provider_year, provider_benchmark
WITH labels AS (
    SELECT rendering_npi, source_year, peer_group_size,
           is_high_cost_p90: if(percentile_rank_payment_per_beneficiary >= 0.9, 1, 0)
    FROM provider_benchmark
    WHERE benchmark_reliable
)
SELECT rendering_npi, source_year, provider_specialty, provider_state, provider_entity_type, is_participating,
       provider_ruca_code, distinct_hcpcs_codes, service_line_count, services_per_beneficiary, peer_group_size,
       is_high_cost_p90
FROM provider_year NATURAL JOIN labels
