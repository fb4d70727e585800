-- uses: provider_year
SELECT rendering_npi, source_year, distinct_hcpcs_codes, service_line_count,
       COLUMNS('^provider_total_|^payment_|^services_')
FROM provider_year
