-- uses: provider_year, provider_benchmark
WITH paid AS (
    SELECT rendering_npi, source_year, provider_specialty, provider_state, provider_entity_type, is_participating,
           provider_ruca_code, distinct_hcpcs_codes, service_line_count, provider_total_payment
    FROM provider_year
    WHERE provider_total_payment > 0
)
SELECT cur.*,
       prior_year_payment: prev.provider_total_payment,
       prior_year_service_line_count: prev.service_line_count,
       peer_group_size: (
           SELECT peer_group_size FROM provider_benchmark
           WHERE rendering_npi = cur.rendering_npi AND source_year = cur.source_year)
FROM paid cur
ASOF LEFT JOIN paid prev ON prev.rendering_npi = cur.rendering_npi AND prev.source_year < cur.source_year
