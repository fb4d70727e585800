-- uses: provider_year
FROM state_regions SEMI JOIN provider_year ON provider_state = state_code
