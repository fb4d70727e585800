-- uses: service_lines
WITH totals AS (
    SELECT rendering_npi, source_year,
           provider_name: min(provider_last_or_org_name),
           provider_entity_type: min(provider_entity_type),
           provider_specialty: min(provider_specialty),
           provider_state: min(provider_state),
           provider_zip5: min(provider_zip5),
           provider_ruca_code: min(provider_ruca_code),
           provider_ruca_desc: min(provider_ruca_desc),
           is_participating: min(is_participating),
           distinct_hcpcs_codes: count(DISTINCT hcpcs_code),
           service_line_count: count(),
           provider_total_beneficiaries: sum(total_beneficiaries)::BIGINT,
           provider_total_services: sum(total_services)::BIGINT,
           provider_total_payment: sum(est_total_payment),
           provider_total_submitted_charge: sum(total_services * avg_submitted_charge),
           provider_total_allowed_amount: sum(total_services * avg_allowed_amt),
           provider_avg_payment_per_service_line: avg(avg_payment_amt),
           payment_per_service: provider_total_payment / nullif(provider_total_services, 0),
           services_per_beneficiary: provider_total_services / nullif(provider_total_beneficiaries, 0),
           payment_per_beneficiary: provider_total_payment / nullif(provider_total_beneficiaries, 0),
           payment_to_allowed_ratio: provider_total_payment / nullif(provider_total_allowed_amount, 0),
           n_near_suppression_lines: count() FILTER (is_near_suppression_threshold)
    FROM service_lines
    GROUP BY rendering_npi, source_year
)
SELECT cur.*,
       yoy_payment_change: cur.provider_total_payment - prev.provider_total_payment,
       yoy_payment_pct_change: cur.provider_total_payment / nullif(prev.provider_total_payment, 0) - 1,
       yoy_services_change: cur.provider_total_services - prev.provider_total_services,
       yoy_services_pct_change: cur.provider_total_services / nullif(prev.provider_total_services, 0) - 1
FROM totals cur
ASOF LEFT JOIN totals prev ON prev.rendering_npi = cur.rendering_npi AND prev.source_year < cur.source_year
