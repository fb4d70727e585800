-- uses: provider_benchmark
SELECT benchmark_reliable,
       row_count: count(),
       pct: floor(10000 * row_count / (SELECT count() FROM provider_benchmark) + 0.5) / 100
FROM provider_benchmark
GROUP BY benchmark_reliable
