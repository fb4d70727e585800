-- uses: fact_model_predictions, dim_provider
SELECT rendering_npi, source_year, model, provider_name, actual_value, predicted_value, predicted_probability
FROM fact_model_predictions JOIN dim_provider USING (rendering_npi)
