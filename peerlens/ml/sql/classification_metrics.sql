-- uses: labelled_scores
SELECT source_year,
       n_rows: count(),
       true_negatives: count() FILTER (NOT positive AND score < 0.5),
       false_positives: count() FILTER (NOT positive AND score >= 0.5),
       false_negatives: count() FILTER (positive AND score < 0.5),
       true_positives: count() FILTER (positive AND score >= 0.5),
       precision_score: true_positives / greatest(true_positives + false_positives, 1),
       recall_score: true_positives / greatest(true_positives + false_negatives, 1),
       f1_score: 2 * true_positives / greatest(2 * true_positives + false_positives + false_negatives, 1)
FROM labelled_scores
GROUP BY source_year
