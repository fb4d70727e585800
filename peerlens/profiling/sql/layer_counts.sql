-- uses: provider_year
FROM (SELECT source_year, raw_rows: count() FROM raw_service_lines GROUP BY ALL)
NATURAL JOIN (
    SELECT source_year,
           typed_rows: sum(service_line_count)::BIGINT,
           distinct_providers: count(),
           total_payment: sum(provider_total_payment)
    FROM provider_year
    GROUP BY ALL
)
