-- uses: report_overview, report_trends, report_cards, report_provider_sliced, report_outliers_sliced
-- uses: report_rankings_sliced, report_procedure_specialty_mix
-- uses: report_provider_scatter, report_provider_procedure_mix, report_procedure_geography, report_models
WITH per_selection AS (
    SELECT selection_id,
           report_overview: (SELECT count() FROM report_overview WHERE selection_id = s.selection_id),
           report_trends: (SELECT count() FROM report_trends WHERE selection_id = s.selection_id),
           report_cards: (SELECT count() FROM report_cards WHERE selection_id = s.selection_id),
           report_provider_sliced: (SELECT count() FROM report_provider_sliced WHERE selection_id = s.selection_id),
           report_outliers_sliced: (SELECT count() FROM report_outliers_sliced WHERE selection_id = s.selection_id),
           report_rankings_sliced: (SELECT count() FROM report_rankings_sliced WHERE selection_id = s.selection_id),
           report_procedure_specialty_mix: (
               SELECT count() FROM report_procedure_specialty_mix WHERE selection_id = s.selection_id)
    FROM slicer_selections s
)
SELECT dataset_name, selection_id, row_count
FROM per_selection UNPIVOT (row_count FOR dataset_name IN (COLUMNS(* EXCLUDE (selection_id))))
UNION ALL SELECT 'report_provider_scatter', NULL, count() FROM report_provider_scatter
UNION ALL SELECT 'report_provider_procedure_mix', NULL, count() FROM report_provider_procedure_mix
UNION ALL SELECT 'report_procedure_geography', NULL, count() FROM report_procedure_geography
UNION ALL SELECT 'report_models', NULL, count() FROM report_models
