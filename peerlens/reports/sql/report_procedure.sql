-- uses: procedure_year, dim_hcpcs
SELECT *,
       payment_per_service: total_payments / nullif(total_services, 0),
       payment_rank: (row_number() OVER (ORDER BY total_payments DESC NULLS LAST, hcpcs_code))::INT,
       in_top_15: payment_rank <= 15
FROM (
    SELECT hcpcs_code, dim_hcpcs.hcpcs_description,
           total_payments: sum(total_payment),
           total_services: sum(total_services)::BIGINT,
           provider_count: sum(provider_count)::BIGINT
    FROM procedure_year JOIN dim_hcpcs USING (hcpcs_code)
    GROUP BY ALL
)
