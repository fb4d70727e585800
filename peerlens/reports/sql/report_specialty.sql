-- uses: specialty_year
SELECT *,
       payment_rank: (row_number() OVER (ORDER BY total_payments DESC NULLS LAST, provider_specialty))::INT,
       in_top_15: payment_rank <= 15
FROM (
    SELECT provider_specialty,
           total_payments: sum(specialty_total_payment),
           total_services: sum(specialty_total_services)::BIGINT,
           total_beneficiary_lines: sum(specialty_total_beneficiary_lines)::BIGINT,
           provider_count: sum(provider_count)::BIGINT,
           payment_per_provider: total_payments / sum(provider_count),
           share_of_national_spend: avg(specialty_share_of_national_spend),
           latest_median_payment_per_service: arg_max_null(specialty_median_payment_per_service, source_year)
    FROM specialty_year
    GROUP BY provider_specialty
)
