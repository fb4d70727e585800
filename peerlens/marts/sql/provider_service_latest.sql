-- uses: service_lines
SELECT rendering_npi, source_year, COLUMNS('^hcpcs_|is_drug_code|place_of_service|^total_|^avg_|^est_|^is_near_')
FROM service_lines
QUALIFY source_year = max(source_year) OVER ()
