-- uses: provider_year
WITH specialties AS (
    SELECT group_name: provider_specialty, total_payment: sum(provider_total_payment), provider_count: count()
    FROM provider_year WHERE source_year = 2023 GROUP BY ALL
),
states AS (
    SELECT group_name: provider_state, total_payment: sum(provider_total_payment), provider_count: count()
    FROM provider_year WHERE source_year = 2023 AND provider_state IS NOT NULL GROUP BY ALL
)
SELECT list_name: 'specialty_payment', list_rank: (row_number() OVER (ORDER BY total_payment DESC, group_name))::INT, *
FROM specialties QUALIFY list_rank <= 15
UNION ALL
SELECT 'state_payment', list_rank: (row_number() OVER (ORDER BY total_payment DESC, group_name))::INT, *
FROM states QUALIFY list_rank <= 15
UNION ALL
SELECT 'specialty_providers', list_rank: (row_number() OVER (ORDER BY provider_count DESC, group_name))::INT, *
FROM specialties WHERE group_name IS NOT NULL QUALIFY list_rank <= 10
