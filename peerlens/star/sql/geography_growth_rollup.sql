-- uses: chosen_values, provider_year, dim_provider
WITH placed AS (
    SELECT place: {
               selection_id: selection_id, geo_level: geo_level, census_region: if(depth > 0, census_region, NULL),
               census_division: if(depth > 1, census_division, NULL), state_name: if(depth > 2, state_name, NULL)
           },
           is_selected: coalesce(source_years IS NULL OR source_year IN source_years, false),
           source_year, rendering_npi, payments: provider_total_payment, services: provider_total_services
    FROM provider_year f
    JOIN dim_provider d USING (rendering_npi)
    LEFT JOIN state_regions ON f.provider_state = state_code
    JOIN chosen_values ON (specialties IS NULL OR f.provider_specialty IN specialties)
        AND (states IS NULL OR state_code IN states) AND (regions IS NULL OR census_region IN regions)
        AND (provider_names IS NULL OR d.provider_name IN provider_names),
    (VALUES (0, 'all'), (1, 'region'), (2, 'division'), (3, 'state')) levels(depth, geo_level)
),
yearly AS (SELECT place, source_year, payments: sum(payments), services: sum(services) FROM placed GROUP BY ALL),
shown AS (
    SELECT place, shown_year: if(is_subtotal, NULL, source_year), current_year: max(source_year),
           total_payments: sum(payments), total_services: sum(services)::BIGINT,
           provider_count: count(DISTINCT rendering_npi)
    FROM placed, (VALUES (false), (true)) kinds(is_subtotal)
    WHERE is_selected
    GROUP BY place, shown_year
)
SELECT unnest(shown.place), source_year: shown_year, current_year, total_payments, total_services, provider_count,
       yoy_payment_pct_change: (cur.payments - prev.payments) / nullif(prev.payments, 0),
       yoy_services_pct_change: (cur.services - prev.services) / nullif(prev.services, 0)
FROM shown
JOIN yearly cur ON cur.place IS NOT DISTINCT FROM shown.place AND cur.source_year = current_year
LEFT JOIN yearly prev ON prev.place IS NOT DISTINCT FROM shown.place AND prev.source_year = current_year - 1
