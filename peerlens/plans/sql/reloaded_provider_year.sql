-- uses: reloaded = provider_year over reloaded_raw
FROM reloaded
