-- uses: peer_costs, peer_stats
WITH compared AS (
    SELECT peer_costs.*, p25, p50, p75, p90,
           members: count() OVER peers,
           standing: if(peer_group_size IS NULL, NULL, percent_rank() OVER (peers ORDER BY cost NULLS LAST)),
           ratio: if(p50 > 0, cost / p50, NULL),
           z: if(mad > 0, 0.6745 * (cost - p50) / mad, NULL)
    FROM peer_costs
    LEFT JOIN (FROM peer_stats WHERE peer_group_size >= 30) USING (provider_specialty, source_year, metric)
    WINDOW peers AS (PARTITION BY provider_specialty, source_year, metric)
)
SELECT rendering_npi, source_year, b.provider_specialty, b.provider_state,
       payment_per_beneficiary: b.cost,
       payment_per_service: s.cost,
       peer_group_size: b.members,
       benchmark_reliable: b.members >= 30,
       specialty_median_payment_per_beneficiary: b.p50,
       specialty_p25_payment_per_beneficiary: b.p25,
       specialty_p75_payment_per_beneficiary: b.p75,
       specialty_iqr_payment_per_beneficiary: b.p75 - b.p25,
       specialty_p90_payment_per_beneficiary: b.p90,
       percentile_rank_payment_per_beneficiary: b.standing,
       relative_cost_ratio_beneficiary: b.ratio,
       robust_z_payment_per_beneficiary: b.z,
       specialty_median_payment_per_service: s.p50,
       specialty_iqr_payment_per_service: s.p75 - s.p25,
       specialty_p90_payment_per_service: s.p90,
       percentile_rank_payment_per_service: s.standing,
       relative_cost_ratio_service: s.ratio,
       robust_z_payment_per_service: s.z
FROM compared b
JOIN compared s USING (rendering_npi, source_year)
WHERE b.metric = 'payment_per_beneficiary' AND s.metric = 'payment_per_service'
