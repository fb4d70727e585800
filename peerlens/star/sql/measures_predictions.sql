-- uses: fact_model_predictions, dim_provider
SELECT provider_specialty, source_year,
       avg_predicted_payment: avg(if(model = 'model1_payment_regressor', predicted_value, NULL)),
       avg_actual_payment: avg(if(model = 'model1_payment_regressor', actual_value, NULL)),
       avg_predicted_probability: avg(predicted_probability)
FROM fact_model_predictions JOIN dim_provider USING (rendering_npi)
GROUP BY ALL
