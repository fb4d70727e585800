-- uses: provider_service_latest, dim_provider, dim_hcpcs
SELECT is_total: grouping(place_of_service) = 1,
       place_of_service, provider_entity_type, dim_hcpcs.is_drug_code,
       service_line_payments: sum(est_total_payment),
       service_line_volume: sum(total_services)::BIGINT,
       distinct_procedures: count(DISTINCT hcpcs_code)
FROM provider_service_latest JOIN dim_provider USING (rendering_npi) JOIN dim_hcpcs USING (hcpcs_code)
GROUP BY GROUPING SETS ((place_of_service, provider_entity_type, dim_hcpcs.is_drug_code), ())
HAVING count() > 0
