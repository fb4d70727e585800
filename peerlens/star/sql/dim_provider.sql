-- uses: provider_year
SELECT rendering_npi,
       arg_max(COLUMNS('^provider_(name|entity_type|specialty|state|zip5|ruca_code|ruca_desc)$'), source_year),
       is_participating_latest: arg_max(is_participating, source_year),
       first_observed_year: min(source_year),
       last_observed_year: max(source_year)
FROM provider_year
GROUP BY ALL
