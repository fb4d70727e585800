-- uses: payment_features, high_cost_features
SELECT model,
       train_years: array_to_string(list_sort(list(DISTINCT source_year) FILTER (NOT held_out)), ','),
       test_year: max(source_year),
       n_train: count() FILTER (NOT held_out),
       n_test: count() FILTER (held_out),
       positive_rate_all: avg(positive),
       positive_rate_test: avg(positive) FILTER (held_out),
       positive_weight: sum(1 - positive) FILTER (NOT held_out) / greatest(sum(positive) FILTER (NOT held_out), 1)
FROM (
    SELECT *, held_out: source_year = max(source_year) OVER (PARTITION BY model)
    FROM (
        SELECT model: 'model2_high_cost_classifier', source_year, positive: is_high_cost_p90 FROM high_cost_features
        UNION ALL SELECT 'model1_payment_regressor', source_year, NULL FROM payment_features
    )
)
GROUP BY model
