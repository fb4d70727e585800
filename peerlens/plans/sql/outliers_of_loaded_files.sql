-- uses: outliers = provider_outliers over loaded_raw
FROM outliers
