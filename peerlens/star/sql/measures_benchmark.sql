-- uses: fact_provider_year
SELECT state_code, source_year,
       provider_count: count(),
       avg_peer_median: avg(specialty_median_payment_per_beneficiary),
       avg_percentile_rank: avg(percentile_rank_payment_per_beneficiary),
       avg_relative_cost_ratio: avg(relative_cost_ratio_beneficiary),
       avg_robust_z: avg(robust_z_payment_per_beneficiary)
FROM fact_provider_year LEFT JOIN state_regions ON provider_state = state_code
GROUP BY ALL
