-- uses: labelled_scores
SELECT DISTINCT source_year,
       threshold: score,
       true_positives: count() FILTER (positive) OVER (yearly ORDER BY score DESC),
       false_positives: count() FILTER (NOT positive) OVER (yearly ORDER BY score DESC),
       true_positive_rate: true_positives / nullif(count() FILTER (positive) OVER yearly, 0),
       false_positive_rate: false_positives / nullif(count() FILTER (NOT positive) OVER yearly, 0)
FROM labelled_scores
WINDOW yearly AS (PARTITION BY source_year)
