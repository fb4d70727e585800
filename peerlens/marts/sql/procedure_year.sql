-- uses: service_lines
WITH totals AS (
    SELECT hcpcs_code,
           hcpcs_description: min(hcpcs_description),
           is_drug_code: min(is_drug_code),
           source_year,
           provider_count: count(DISTINCT rendering_npi),
           total_services: sum(total_services)::BIGINT,
           total_beneficiary_lines: sum(total_beneficiaries)::BIGINT,
           total_payment: sum(est_total_payment),
           avg_payment_per_service: avg(avg_payment_amt),
           median_payment_per_service: median(avg_payment_amt)
    FROM service_lines
    GROUP BY ALL
)
SELECT cur.*,
       yoy_payment_change: cur.total_payment - prev.total_payment,
       yoy_payment_pct_change: cur.total_payment / nullif(prev.total_payment, 0) - 1
FROM totals cur
ASOF LEFT JOIN totals prev ON prev.hcpcs_code = cur.hcpcs_code AND prev.source_year < cur.source_year
