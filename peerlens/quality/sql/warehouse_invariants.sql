-- uses: provider_outliers
SELECT *, passed: violations = 0
FROM (
    SELECT rule_name: 'typed_equals_raw',
           rows_checked: count(),
           violations: abs(count() - (SELECT count() FROM service_lines))
    FROM raw_service_lines
    UNION ALL
    SELECT 'payment_positive', count(), count() FILTER (coalesce(provider_total_payment, 0) <= 0) FROM provider_year
    UNION ALL
    SELECT 'small_groups_unreliable', count(), count() FILTER (benchmark_reliable)
    FROM provider_benchmark WHERE peer_group_size < 30
    UNION ALL
    SELECT 'small_groups_unflagged', count(), count() FILTER (peer_group_size < 30) FROM provider_outliers
)
