-- uses: payment_features
WITH frequencies AS (
    SELECT column_name, x, n: count(x)
    FROM (SELECT COLUMNS('npi|specialty|state|entity|participating')::VARCHAR FROM payment_features)
    UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name,
       n_values: sum(n)::BIGINT,
       n_distinct: nullif(count(x), 0),
       top_value: first(x ORDER BY n DESC, x),
       top_count: nullif(max(n), 0)
FROM frequencies
GROUP BY column_name
UNION ALL BY NAME
SELECT column_name, n_values: count(x), mean_value: avg(x), std_value: stddev_samp(x), min_value: min(x),
       p25: quantile_cont(x, 0.25), p50: quantile_cont(x, 0.5), p75: quantile_cont(x, 0.75), max_value: max(x)
FROM (SELECT COLUMNS('year|ruca|codes|count|payment|size')::DOUBLE FROM payment_features)
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
GROUP BY column_name
