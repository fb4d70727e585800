-- uses: provider_service_latest, specialty_year, state_year, procedure_year, procedure_specialty_mix, provider_outliers
SELECT table_name, source_year, row_count: count()
FROM (
    SELECT table_name: 'provider_year', source_year FROM provider_year
    UNION ALL SELECT 'provider_service_latest', source_year FROM provider_service_latest
    UNION ALL SELECT 'specialty_year', source_year FROM specialty_year
    UNION ALL SELECT 'state_year', source_year FROM state_year
    UNION ALL SELECT 'procedure_year', source_year FROM procedure_year
    UNION ALL SELECT 'procedure_specialty_mix', source_year FROM procedure_specialty_mix
    UNION ALL SELECT 'provider_benchmark', source_year FROM provider_benchmark
    UNION ALL SELECT 'provider_outliers', source_year FROM provider_outliers
)
GROUP BY ALL
