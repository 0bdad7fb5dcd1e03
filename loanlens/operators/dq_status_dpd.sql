-- Loan status against days past due in the raw extract.
SELECT 'V3' AS check_id, rule, rows_checked, violations, violations = 0 AS passed FROM (
    SELECT 'npa_dpd_below_91' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE CASE lower(trim(loan_status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed' WHEN 'npa' THEN 'NPA' WHEN 'written-off' THEN 'Written-Off' END = 'NPA' AND dpd < 91) AS violations FROM loan_book
    UNION ALL
    SELECT 'written_off_dpd_below_91', count(*), count(*) FILTER (WHERE CASE lower(trim(loan_status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed' WHEN 'npa' THEN 'NPA' WHEN 'written-off' THEN 'Written-Off' END = 'Written-Off' AND dpd < 91) FROM loan_book
    UNION ALL
    SELECT 'closed_dpd_above_0', count(*), count(*) FILTER (WHERE CASE lower(trim(loan_status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed' WHEN 'npa' THEN 'NPA' WHEN 'written-off' THEN 'Written-Off' END = 'Closed' AND dpd > 0) FROM loan_book
)
