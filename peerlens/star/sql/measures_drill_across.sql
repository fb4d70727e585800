-- uses: provider_year, specialty_year, procedure_specialty_mix
SELECT provider_specialty, source_year,
       total_payments: sum(provider_total_payment),
       provider_count: count(DISTINCT rendering_npi),
       specialty_payments: sum(specialty_total_payment),
       specialty_share: sum(specialty_share_of_national_spend),
       mix_payments: sum(total_payment)
FROM (FROM provider_year UNION ALL BY NAME FROM specialty_year UNION ALL BY NAME FROM procedure_specialty_mix)
GROUP BY ALL
