-- uses: chosen_values, report_specialty, report_geography, report_procedure
WITH kept AS (
    SELECT selection_id, page: 'specialty', item: provider_specialty, report_specialty.*
    FROM report_specialty JOIN chosen_values ON specialties IS NULL OR provider_specialty IN specialties
    UNION ALL BY NAME
    SELECT selection_id, page: 'geography', item: state_code, item_label: state_name, report_geography.*
    FROM report_geography JOIN chosen_values ON regions IS NULL OR census_region IN regions
    UNION ALL BY NAME
    SELECT selection_id, page: 'procedure', item: hcpcs_code, item_label: hcpcs_description, report_procedure.*
    FROM report_procedure JOIN chosen_values ON hcpcs_codes IS NULL OR hcpcs_code IN hcpcs_codes
),
renumbered AS (
    SELECT *, place: (row_number() OVER (PARTITION BY selection_id, page ORDER BY payment_rank))::INT FROM kept
)
SELECT selection_id, page, item, item_label, census_region, total_payments, total_services, total_beneficiary_lines,
       provider_count, payment_per_provider, payment_per_beneficiary, payment_per_service, share_of_national_spend,
       latest_median_payment_per_service, payment_rank: place, in_top_15: place <= 15
FROM renumbered
