-- uses: provider_benchmark
WITH used AS (
    SELECT rendering_npi, source_year, b.provider_specialty, b.provider_state, hcpcs_code, place_of_service,
           people: total_beneficiaries, actual: est_total_payment,
           standardized: est_total_payment / avg_payment_amt * avg_standardized_amt
    FROM service_lines JOIN provider_benchmark b USING (rendering_npi, source_year)
    WHERE benchmark_reliable AND total_beneficiaries > 0 AND est_total_payment > 0 AND avg_payment_amt > 0
      AND avg_standardized_amt > 0
),
expected AS (
    SELECT *, by_procedure: people * sum(standardized) OVER service / sum(people) OVER service,
           by_specialty: people * sum(standardized) OVER peers / sum(people) OVER peers
    FROM used
    WINDOW peers AS (PARTITION BY source_year, provider_specialty),
           service AS (PARTITION BY source_year, provider_specialty, hcpcs_code, place_of_service)
)
SELECT grain, member: if(grain = 'provider', rendering_npi, provider_state), source_year,
       actual_payment: sum(actual), standardized_payment: sum(standardized),
       procedure_expected: sum(by_procedure), specialty_expected: sum(by_specialty),
       price_index: actual_payment / standardized_payment,
       intensity_index: standardized_payment / procedure_expected,
       mix_index: procedure_expected / specialty_expected
FROM expected, (VALUES ('provider'), ('state')) grains(grain)
GROUP BY grain, member, source_year
