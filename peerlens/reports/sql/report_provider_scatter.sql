-- uses: fact_provider_year
SELECT page: if(grouping(is_high_cost_outlier) = 1, 'provider', 'outliers'),
       rendering_npi, is_high_cost_outlier,
       payment_per_beneficiary: sum(provider_total_payment) / nullif(sum(provider_total_beneficiaries), 0),
       avg_relative_cost_ratio: avg(relative_cost_ratio_beneficiary),
       avg_percentile_rank: avg(percentile_rank_payment_per_beneficiary)
FROM fact_provider_year
GROUP BY rendering_npi, ROLLUP (is_high_cost_outlier)
