-- Payment date against amount paid in the raw extract.
SELECT 'V4' AS check_id, rule, rows_checked, violations, violations = 0 AS passed FROM (
    SELECT 'unpaid_with_amount' AS rule, count(*) AS rows_checked,
           count(*) FILTER (WHERE payment_date IS NULL AND amount_paid > 0 AND NOT isnan(amount_paid)) AS violations FROM loan_book
    UNION ALL
    SELECT 'paid_without_amount', count(*), count(*) FILTER (WHERE payment_date IS NOT NULL AND amount_paid = 0) FROM loan_book
)
