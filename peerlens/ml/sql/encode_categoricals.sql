-- uses: payment_features
SELECT rendering_npi, source_year,
       specialty_index: if(provider_specialty IS NULL, 0, dense_rank() OVER (ORDER BY provider_specialty))::INT - 1,
       state_index: if(provider_state IS NULL, 0, dense_rank() OVER (ORDER BY provider_state))::INT - 1,
       entity_type_index:
           if(provider_entity_type IS NULL, 0, dense_rank() OVER (ORDER BY provider_entity_type))::INT - 1
FROM payment_features
