-- uses: labelled_scores
SELECT source_year,
       n_positives: count() FILTER (positive),
       n_negatives: count() FILTER (NOT positive),
       roc_auc: (sum(mid_rank) FILTER (positive) - n_positives * (n_positives + 1) / 2)
           / nullif(n_positives * n_negatives, 0),
       pr_auc: coalesce(avg(precision_from_here) FILTER (positive), 0)
FROM (
    SELECT *,
           mid_rank: (rank() OVER (yearly ORDER BY score) + count() OVER (yearly ORDER BY score)) / 2,
           precision_from_here: avg(positive::INT) OVER (yearly ORDER BY score DESC)
    FROM labelled_scores
    WINDOW yearly AS (PARTITION BY source_year)
)
GROUP BY source_year
