-- uses: provider_year
SELECT rendering_npi, source_year, provider_specialty, provider_state,
       metric: unnest(['payment_per_beneficiary', 'payment_per_service']),
       cost: unnest([payment_per_beneficiary, payment_per_service])
FROM provider_year
WHERE payment_per_beneficiary > 0 AND provider_specialty IS NOT NULL
