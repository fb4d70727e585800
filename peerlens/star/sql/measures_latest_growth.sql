-- uses: provider_year
WITH totals AS (
    SELECT census_region, source_year, payments: sum(provider_total_payment), services: sum(provider_total_services)
    FROM provider_year LEFT JOIN state_regions ON provider_state = state_code
    GROUP BY ALL
)
SELECT cur.census_region,
       yoy_payment_pct_change: (cur.payments - prev.payments) / nullif(prev.payments, 0),
       yoy_services_pct_change: (cur.services - prev.services) / nullif(prev.services, 0)
FROM totals cur
LEFT JOIN totals prev ON prev.source_year = cur.source_year - 1
    AND prev.census_region IS NOT DISTINCT FROM cur.census_region
QUALIFY cur.source_year = max(cur.source_year) OVER (PARTITION BY cur.census_region)
