-- uses: high_cost_features
SELECT DISTINCT rendering_npi, source_year, provider_specialty,
       score: predicted_probability,
       positive: is_high_cost_p90 = 1
FROM high_cost_scores JOIN high_cost_features USING (rendering_npi, source_year)
WHERE isfinite(predicted_probability)
