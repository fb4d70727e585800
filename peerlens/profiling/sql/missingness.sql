-- uses: service_lines
SELECT total_rows: count(),
       null_specialty: count() FILTER (provider_specialty IS NULL),
       null_state: count() FILTER (coalesce(provider_state, '') = ''),
       null_beneficiaries: count() FILTER (total_beneficiaries IS NULL),
       null_payment: count() FILTER (avg_payment_amt IS NULL)
FROM service_lines
