-- uses: chosen_values, provider_year, specialty_year, state_year
WITH providers AS (
    FROM provider_year
    LEFT JOIN state_regions ON provider_state = state_code
    JOIN chosen_values ON (source_years IS NULL OR source_year IN source_years)
        AND (specialties IS NULL OR provider_specialty IN specialties) AND (states IS NULL OR state_code IN states)
),
cards AS (
    SELECT selection_id,
           total_payments: sum(provider_total_payment),
           provider_count: count(DISTINCT rendering_npi)::DOUBLE,
           total_services: sum(provider_total_services)::DOUBLE,
           total_beneficiary_lines: sum(provider_total_beneficiaries)::DOUBLE,
           payment_per_provider: total_payments / nullif(provider_count, 0),
           payment_per_service: total_payments / nullif(total_services, 0)
    FROM chosen_values LEFT JOIN providers USING (selection_id)
    GROUP BY selection_id
)
SELECT selection_id, panel: 'card', item, figure
FROM cards UNPIVOT INCLUDE NULLS (figure FOR item IN (COLUMNS(* EXCLUDE (selection_id))))
UNION ALL
SELECT selection_id, 'year', source_year::VARCHAR, sum(provider_total_payment) FROM providers GROUP BY ALL
UNION ALL
SELECT selection_id, 'specialty', provider_specialty, figure: sum(specialty_total_payment)
FROM specialty_year
JOIN chosen_values ON (source_years IS NULL OR source_year IN source_years)
    AND (specialties IS NULL OR provider_specialty IN specialties)
GROUP BY selection_id, provider_specialty
QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY figure DESC NULLS LAST, provider_specialty) <= 15
UNION ALL
SELECT selection_id, 'state', state_name, sum(state_total_payment)
FROM state_year
LEFT JOIN state_regions ON provider_state = state_code
JOIN chosen_values ON (source_years IS NULL OR source_year IN source_years) AND (states IS NULL OR state_code IN states)
GROUP BY ALL
