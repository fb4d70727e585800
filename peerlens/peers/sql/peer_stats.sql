-- uses: peer_costs
SELECT provider_specialty, source_year, metric,
       peer_group_size: count(),
       p25: quantile_cont(cost, 0.25),
       p50: quantile_cont(cost, 0.5),
       p75: quantile_cont(cost, 0.75),
       p90: quantile_cont(cost, 0.9),
       mad: mad(cost)
FROM peer_costs
GROUP BY ALL
