-- uses: specialty_year
SELECT grain: if(grouping(source_year) = 1, 'all', 'year'),
       source_year,
       specialty_payments: sum(specialty_total_payment),
       specialty_provider_count: sum(provider_count)::BIGINT,
       specialty_share: avg(specialty_share_of_national_spend),
       specialty_payment_per_provider: specialty_payments / specialty_provider_count
FROM specialty_year
GROUP BY ROLLUP (source_year)
HAVING count() > 0
