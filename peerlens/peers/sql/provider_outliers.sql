-- uses: provider_benchmark, outlier_disclaimer
SELECT rendering_npi, source_year, provider_specialty, provider_state, peer_group_size,
       COLUMNS('^(payment|specialty_median|percentile_rank|relative_cost|robust_z)_.*beneficiary$'),
       flag_percentile_method: percentile_rank_payment_per_beneficiary >= 0.9,
       flag_iqr_method: payment_per_beneficiary
           > specialty_p75_payment_per_beneficiary + 1.5 * specialty_iqr_payment_per_beneficiary,
       flag_robust_z_method: robust_z_payment_per_beneficiary > 3.5,
       methods_triggered_count: flag_percentile_method::INT + flag_iqr_method::INT + flag_robust_z_method::INT,
       is_high_cost_outlier: true IN (flag_percentile_method, flag_iqr_method, flag_robust_z_method),
       methodology_disclaimer: (FROM outlier_disclaimer)
FROM provider_benchmark
WHERE is_high_cost_outlier
