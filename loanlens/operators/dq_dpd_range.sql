-- Days past due between 0 and 365 in the raw extract.
SELECT 'V6' AS check_id, rule, rows_checked, violations, violations = 0 AS passed FROM (
    SELECT 'dpd_negative' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE dpd < 0) AS violations FROM loan_book
    UNION ALL
    SELECT 'dpd_above_365', count(*), count(*) FILTER (WHERE dpd > 365) FROM loan_book
)
