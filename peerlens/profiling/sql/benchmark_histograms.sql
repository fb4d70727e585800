-- uses: provider_benchmark
WITH taken AS (
    SELECT metric: 'percentile_rank', n: 50, x: percentile_rank_payment_per_beneficiary
    FROM provider_benchmark WHERE benchmark_reliable
    UNION ALL
    SELECT 'robust_z', 80, x: robust_z_payment_per_beneficiary FROM provider_benchmark WHERE x >= -5 AND x <= 20
),
ranges AS (SELECT metric, n, low: min(x), span: max(x) - min(x) FROM taken GROUP BY metric, n HAVING span > 0)
SELECT metric, bin_index,
       lower_bound: low + span * bin_index / n,
       upper_bound: low + span * (bin_index + 1) / n,
       row_count: (
           SELECT count() FROM taken
           WHERE taken.metric = bins.metric AND least(floor((x - low) / span * n), n - 1) = bin_index)
FROM (SELECT *, bin_index: unnest(range(n))::INT FROM ranges) bins
