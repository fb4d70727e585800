-- uses: regression_metrics, classification_metrics, ranking_metrics
SELECT model: 'Model 1: Payment Prediction',
       metric: unnest(['MAE', 'RMSE', 'R2']),
       metric_value: unnest(arg_max([mae, rmse, r2], source_year))
FROM regression_metrics
UNION ALL
SELECT 'Model 2: High-Cost Classification', unnest(['PRECISION', 'RECALL', 'F1']),
       unnest(arg_max([precision_score, recall_score, f1_score], source_year))
FROM classification_metrics
UNION ALL
SELECT 'Model 2: High-Cost Classification', unnest(['ROC AUC', 'PR AUC']),
       unnest(arg_max([roc_auc, pr_auc], source_year))
FROM ranking_metrics
