-- uses: provider_year
WITH logs AS (
    SELECT x: log10(provider_total_payment) FROM provider_year WHERE source_year = 2023 AND provider_total_payment > 0
),
bins AS (SELECT bin_index: unnest(range(60))::INT, low: min(x), span: max(x) - min(x) FROM logs HAVING max(x) > min(x))
SELECT bin_index,
       lower_bound: 10 ** (low + span * bin_index / 60),
       upper_bound: 10 ** (low + span * (bin_index + 1) / 60),
       provider_count: (SELECT count() FROM logs WHERE least(floor((x - low) / span * 60), 59) = bin_index)
FROM bins
