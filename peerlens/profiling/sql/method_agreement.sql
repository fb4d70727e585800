-- uses: provider_outliers
SELECT methods_triggered_count, row_count: count() FROM provider_outliers GROUP BY ALL
