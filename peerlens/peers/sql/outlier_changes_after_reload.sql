-- uses: fact_provider_year, fact_after = fact_provider_year over reloaded_raw, outlier_disclaimer
SELECT rendering_npi, source_year,
       change_kind: if(a.is_high_cost_outlier, 'flagged', 'cleared'),
       payment_per_beneficiary_before: b.payment_per_beneficiary,
       payment_per_beneficiary_after: a.payment_per_beneficiary,
       percentile_rank_before: b.percentile_rank_payment_per_beneficiary,
       percentile_rank_after: a.percentile_rank_payment_per_beneficiary,
       methodology_disclaimer: (FROM outlier_disclaimer)
FROM fact_provider_year b
FULL JOIN fact_after a USING (rendering_npi, source_year)
WHERE coalesce(a.is_high_cost_outlier, false) <> coalesce(b.is_high_cost_outlier, false)
