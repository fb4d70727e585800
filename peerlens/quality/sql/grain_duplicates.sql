-- uses: service_lines
SELECT rendering_npi, hcpcs_code, place_of_service, source_year, line_count: count()
FROM service_lines
GROUP BY ALL
HAVING line_count > 1
