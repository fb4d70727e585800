-- uses: slice_payments, reloaded = slice_payments over reloaded_raw
SELECT *, all_passed: bool_and(passed) OVER ()
FROM (
    SELECT slice_kind, slice_key, source_year,
           expected_value: reloaded.payment,
           exported_value: slice_payments.payment,
           passed: coalesce(abs(expected_value - exported_value) <= greatest(1, 1e-9 * abs(expected_value)),
                            expected_value IS NULL AND exported_value IS NULL)
    FROM reloaded FULL JOIN slice_payments USING (slice_kind, slice_key, source_year)
)
