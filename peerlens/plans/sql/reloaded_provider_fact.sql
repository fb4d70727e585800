-- uses: reloaded = fact_provider_year over reloaded_raw
FROM reloaded
