-- uses: state_year
SELECT *,
       payment_rank: (row_number() OVER (ORDER BY total_payments DESC NULLS LAST, state_code NULLS LAST))::INT,
       in_top_15: payment_rank <= 15
FROM (
    SELECT state_code, state_name, census_region,
           total_payments: sum(state_total_payment),
           provider_count: sum(provider_count)::BIGINT,
           payment_per_provider: total_payments / sum(provider_count),
           payment_per_beneficiary: total_payments / nullif(sum(state_total_beneficiary_lines), 0),
           share_of_national_spend: avg(state_share_of_national_spend)
    FROM state_year LEFT JOIN state_regions ON provider_state = state_code
    GROUP BY state_code, state_name, census_region
)
