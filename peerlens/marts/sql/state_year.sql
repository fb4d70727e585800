-- uses: provider_year
WITH totals AS (
    SELECT provider_state, source_year,
           provider_count: count(),
           state_total_beneficiary_lines: sum(provider_total_beneficiaries)::BIGINT,
           state_total_services: sum(provider_total_services)::BIGINT,
           state_total_payment: sum(provider_total_payment)
    FROM provider_year
    GROUP BY ALL
    HAVING length(provider_state) > 0
)
SELECT cur.*,
       payment_per_provider: cur.state_total_payment / cur.provider_count,
       payment_per_beneficiary: cur.state_total_payment / nullif(cur.state_total_beneficiary_lines, 0),
       state_share_of_national_spend: cur.state_total_payment
           / (SELECT nullif(sum(state_total_payment), 0) FROM totals WHERE source_year = cur.source_year),
       yoy_payment_change: cur.state_total_payment - prev.state_total_payment,
       yoy_payment_pct_change: cur.state_total_payment / nullif(prev.state_total_payment, 0) - 1
FROM totals cur
ASOF LEFT JOIN totals prev ON prev.provider_state = cur.provider_state AND prev.source_year < cur.source_year
