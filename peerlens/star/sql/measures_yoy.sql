-- uses: provider_year
WITH totals AS (
    SELECT provider_specialty, provider_state, source_year,
           total_payments: sum(provider_total_payment),
           total_services: sum(provider_total_services)::BIGINT
    FROM provider_year
    GROUP BY ALL
)
SELECT cur.*,
       yoy_payment_pct_change: (cur.total_payments - prev.total_payments) / nullif(prev.total_payments, 0),
       yoy_services_pct_change: (cur.total_services - prev.total_services) / nullif(prev.total_services, 0)
FROM totals cur
LEFT JOIN totals prev ON prev.source_year = cur.source_year - 1
    AND prev.provider_specialty IS NOT DISTINCT FROM cur.provider_specialty
    AND prev.provider_state IS NOT DISTINCT FROM cur.provider_state
