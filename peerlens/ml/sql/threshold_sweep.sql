-- uses: labelled_scores
SELECT *, is_best: row_number() OVER (PARTITION BY source_year ORDER BY f1_score DESC, cutoff_percent) = 1
FROM (
    SELECT source_year, cutoff_percent,
           n_flagged: count() FILTER (score >= cutoff_percent / 100),
           true_positives: count() FILTER (score >= cutoff_percent / 100 AND positive),
           precision_score: true_positives / greatest(n_flagged, 1),
           recall_score: true_positives / greatest(count() FILTER (positive), 1),
           f1_score: 2 * true_positives / greatest(n_flagged + count() FILTER (positive), 1)
    FROM (SELECT *, cutoff_percent: unnest(range(1, 100))::INT FROM labelled_scores)
    GROUP BY source_year, cutoff_percent
)
