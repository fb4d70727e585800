-- uses: provider_year
WITH totals AS (
    SELECT provider_specialty, source_year,
           provider_count: count(),
           specialty_total_beneficiary_lines: sum(provider_total_beneficiaries)::BIGINT,
           specialty_total_services: sum(provider_total_services)::BIGINT,
           specialty_total_payment: sum(provider_total_payment),
           specialty_avg_payment_per_beneficiary: avg(payment_per_beneficiary),
           specialty_median_payment_per_beneficiary: median(payment_per_beneficiary),
           specialty_median_payment_per_service: median(payment_per_service),
           payment_per_provider: specialty_total_payment / provider_count,
           services_per_provider: specialty_total_services / provider_count
    FROM provider_year
    GROUP BY provider_specialty, source_year
    HAVING provider_specialty IS NOT NULL
)
SELECT cur.*,
       specialty_share_of_national_spend: cur.specialty_total_payment
           / (SELECT nullif(sum(specialty_total_payment), 0) FROM totals WHERE source_year = cur.source_year),
       yoy_payment_change: cur.specialty_total_payment - prev.specialty_total_payment,
       yoy_payment_pct_change: cur.specialty_total_payment / nullif(prev.specialty_total_payment, 0) - 1
FROM totals cur
ASOF LEFT JOIN totals prev ON prev.provider_specialty = cur.provider_specialty AND prev.source_year < cur.source_year
