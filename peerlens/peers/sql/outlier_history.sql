-- uses: provider_outliers
WITH years AS (
    SELECT rendering_npi, source_year, y.provider_specialty,
           percentile_rank: b.percentile_rank_payment_per_beneficiary,
           flagged: is_high_cost_outlier IS TRUE,
           excess_payment: provider_total_payment
               - o.specialty_median_payment_per_beneficiary * provider_total_beneficiaries
    FROM provider_year y
    LEFT JOIN provider_benchmark b USING (rendering_npi, source_year)
    LEFT JOIN provider_outliers o USING (rendering_npi, source_year)
),
records AS (
    SELECT now.*, years_observed: count(), flagged_years: list(past.source_year) FILTER (past.flagged),
           excess_payment_so_far: sum(past.excess_payment),
           prior: arg_max(past, past.source_year) FILTER (past.source_year < now.source_year)
    FROM years now JOIN years past ON now.rendering_npi = past.rendering_npi AND past.source_year <= now.source_year
    WHERE now.flagged
    GROUP BY ALL
)
SELECT rendering_npi, source_year, provider_specialty, percentile_rank,
       prior_year: prior.source_year, prior_percentile_rank: prior.percentile_rank, years_observed,
       excess_payment, excess_payment_so_far, years_flagged: len(flagged_years),
       flagged_in_a_row: list_min([n FOR n IN range(len(flagged_years) + 1) IF source_year - n NOT IN flagged_years]),
       methodology_disclaimer: (FROM outlier_disclaimer)
FROM records
