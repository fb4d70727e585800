-- uses: service_lines
SELECT hcpcs_code, provider_specialty, source_year,
       provider_count: count(DISTINCT rendering_npi),
       total_services: sum(total_services)::BIGINT,
       total_payment: sum(est_total_payment)
FROM (FROM service_lines QUALIFY source_year = max(source_year) OVER ())
GROUP BY ALL
