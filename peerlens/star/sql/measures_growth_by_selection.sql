-- uses: chosen_values, provider_year, dim_provider
WITH totals AS (
    SELECT selection_id, grain, region: if(grain = 'region', census_region, NULL), source_year,
           is_selected: coalesce(source_years IS NULL OR source_year IN source_years, false),
           payments: sum(provider_total_payment), services: sum(provider_total_services)::BIGINT
    FROM provider_year f
    JOIN dim_provider d USING (rendering_npi)
    LEFT JOIN state_regions ON f.provider_state = state_code
    JOIN chosen_values ON (specialties IS NULL OR f.provider_specialty IN specialties)
        AND (states IS NULL OR state_code IN states) AND (regions IS NULL OR census_region IN regions)
        AND (provider_names IS NULL OR d.provider_name IN provider_names),
    (VALUES ('all'), ('region'), ('year')) grains(grain)
    GROUP BY ALL
)
SELECT cur.selection_id, cur.grain, census_region: cur.region, current_year: cur.source_year,
       current_payments: cur.payments, prior_payments: prev.payments,
       current_services: cur.services, prior_services: prev.services,
       yoy_payment_pct_change: (cur.payments - prev.payments) / nullif(prev.payments, 0),
       yoy_services_pct_change: (cur.services - prev.services) / nullif(prev.services, 0)
FROM totals cur
LEFT JOIN totals prev ON prev.selection_id = cur.selection_id AND prev.grain = cur.grain
    AND prev.region IS NOT DISTINCT FROM cur.region AND prev.source_year = cur.source_year - 1
WHERE cur.is_selected
QUALIFY cur.grain = 'year'
    OR cur.source_year = max(cur.source_year) OVER (PARTITION BY cur.selection_id, cur.grain, cur.region)
