-- uses: provider_year, provider_benchmark, provider_outliers
SELECT p.* EXCLUDE (provider_name, provider_entity_type, provider_zip5, provider_ruca_code, provider_ruca_desc,
                    is_participating, provider_avg_payment_per_service_line, n_near_suppression_lines),
       standing.* EXCLUDE (rendering_npi, source_year),
       is_high_cost_outlier: flagged.rendering_npi IS NOT NULL,
       outlier_methods_triggered_count: coalesce(methods_triggered_count, 0)
FROM provider_year p
LEFT JOIN (
    SELECT rendering_npi, source_year, peer_group_size, benchmark_reliable,
           COLUMNS('^(specialty_median|specialty_p90|percentile_rank|relative_cost|robust_z)_.*beneficiary$')
    FROM provider_benchmark
) standing USING (rendering_npi, source_year)
LEFT JOIN provider_outliers flagged USING (rendering_npi, source_year)
