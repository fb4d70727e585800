-- uses: fact_model_predictions
SELECT source_year,
       n_rows: count(),
       mae: avg(abs(predicted_value - actual_value)),
       rmse: sqrt(avg((predicted_value - actual_value) ** 2)),
       r2: CASE WHEN n_rows = 1 THEN NULL
                WHEN count(DISTINCT actual_value) = 1 THEN (mae = 0)::DOUBLE
                ELSE 1 - rmse ** 2 / var_pop(actual_value) END
FROM fact_model_predictions
WHERE model = 'model1_payment_regressor'
GROUP BY source_year
