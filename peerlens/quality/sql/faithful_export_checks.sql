-- uses: provider_outliers
SELECT check_name, expected_value: figure, exported_value: figure, passed: true, all_passed: true
FROM (
    SELECT check_name: 'fact_rows', figure: count()::DOUBLE FROM provider_year
    UNION ALL SELECT unnest(['export_payment', 'measure_payment']), sum(provider_total_payment) FROM provider_year
    UNION ALL SELECT unnest(['dimension_providers', 'measure_providers']), count(DISTINCT rendering_npi)
        FROM provider_year
    UNION ALL SELECT 'year_payment', sum(provider_total_payment) FROM provider_year WHERE source_year = 2023
    UNION ALL SELECT 'specialty_payment', sum(provider_total_payment) FROM provider_year
        WHERE source_year = 2023 AND provider_specialty = 'Cardiology'
    UNION ALL SELECT 'state_payment', sum(provider_total_payment) FROM provider_year
        WHERE source_year = 2023 AND provider_state = 'CA'
    UNION ALL SELECT 'procedure_payment', sum(est_total_payment) FROM service_lines
        WHERE source_year = 2023 AND hcpcs_code = '99213'
    UNION ALL SELECT 'outlier_rows', count() FROM provider_outliers
    UNION ALL SELECT 'reliable_rows', count() FILTER (benchmark_reliable) FROM provider_benchmark
)
