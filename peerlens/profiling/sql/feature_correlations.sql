-- uses: payment_features
WITH cells AS (
    FROM (SELECT rendering_npi, source_year, COLUMNS('participating|ruca|codes|count|prior|size')::DOUBLE
          FROM payment_features)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (rendering_npi, source_year))))
)
SELECT feature_a: a.feature, feature_b: b.feature,
       n_rows: count(a.x + b.x),
       correlation: CASE WHEN count(DISTINCT a.x + 0 * b.x) > 1 AND count(DISTINCT b.x + 0 * a.x) > 1
                         THEN corr(a.x, b.x) END
FROM cells a JOIN cells b USING (rendering_npi, source_year)
GROUP BY a.feature, b.feature
