-- uses: dim_provider, provider_service_latest
SELECT provider_name, lines.*
FROM provider_service_latest lines JOIN dim_provider USING (rendering_npi)
WHERE provider_name IN (SELECT unnest(provider_names) FROM slicer_selections)
