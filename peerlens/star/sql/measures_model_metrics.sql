-- uses: dim_model_metrics
SELECT payment_model_mae: card['MAE'], payment_model_rmse: card['RMSE'], payment_model_r2: card['R2'],
       high_cost_model_precision: card['PRECISION'], high_cost_model_recall: card['RECALL'],
       high_cost_model_f1: card['F1'], high_cost_model_roc_auc: card['ROC AUC'], high_cost_model_pr_auc: card['PR AUC']
FROM (SELECT card: map(list(metric), list(metric_value)) FROM dim_model_metrics)
