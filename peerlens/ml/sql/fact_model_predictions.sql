-- uses: payment_features, labelled_scores
SELECT DISTINCT rendering_npi, source_year,
       model: 'model1_payment_regressor',
       actual_value: provider_total_payment,
       predicted_value: predicted_payment,
       predicted_probability: NULL::DOUBLE
FROM payment_forecasts JOIN payment_features USING (rendering_npi, source_year)
WHERE isfinite(predicted_payment)
UNION ALL
SELECT rendering_npi, source_year, 'model2_high_cost_classifier', positive::DOUBLE, (score >= 0.5)::DOUBLE, score
FROM labelled_scores
