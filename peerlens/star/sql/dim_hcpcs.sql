-- uses: procedure_year
SELECT hcpcs_code, arg_max(COLUMNS('hcpcs_description|is_drug_code'), source_year) FROM procedure_year GROUP BY ALL
