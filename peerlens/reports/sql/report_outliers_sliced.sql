-- uses: chosen_values, report_outliers
SELECT selection_id, report_outliers.*
FROM report_outliers JOIN chosen_values ON specialties IS NULL OR provider_specialty IN specialties
