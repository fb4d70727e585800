-- uses: provider_year, provider_service_latest
FROM (
    SELECT table_name: 'dim_year', member_label: source_year::VARCHAR, source_year FROM provider_year
    UNION SELECT 'dim_specialty', provider_specialty, NULL FROM provider_year
    UNION SELECT 'dim_place_of_service', place_of_service, NULL FROM provider_service_latest
)
WHERE member_label IS NOT NULL
