-- uses: chosen_values, report_provider
SELECT selection_id, report_provider.*
FROM report_provider JOIN chosen_values ON provider_names IS NULL OR provider_name IN provider_names
