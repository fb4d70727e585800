-- uses: provider_year, specialty_year
WITH boxes AS (
    SELECT provider_specialty,
           costs: list(payment_per_beneficiary),
           q: quantile_cont(payment_per_beneficiary, [0.25, 0.5, 0.75])
    FROM provider_year
    SEMI JOIN (FROM specialty_year WHERE source_year = 2023 ORDER BY provider_count DESC, provider_specialty LIMIT 10)
        USING (provider_specialty, source_year)
    WHERE payment_per_beneficiary >= 0 AND payment_per_beneficiary <= 2000
    GROUP BY ALL
),
whiskers AS (
    SELECT *,
           whisker_low: least(list_min([x FOR x IN costs IF x >= q[1] - 1.5 * (q[3] - q[1])]), q[1]),
           whisker_high: greatest(list_max([x FOR x IN costs IF x <= q[3] + 1.5 * (q[3] - q[1])]), q[3])
    FROM boxes
)
SELECT provider_specialty,
       median_order: (row_number() OVER (ORDER BY q[2], provider_specialty))::INT,
       n_values: len(costs), whisker_low, p25: q[1], p50: q[2], p75: q[3], whisker_high,
       n_beyond: len([x FOR x IN costs IF x < whisker_low OR x > whisker_high])
FROM whiskers
