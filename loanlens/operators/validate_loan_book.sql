-- Every rule row of the quality run: V1 to V6 and V8.
SELECT check_id, rule, rows_checked, violations, passed FROM (
SELECT 'V1' AS check_id, rule, rows_checked, violations, violations = 0 OR rule = 'payment_date' AS passed FROM (
    SELECT 'loan_id' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE loan_id IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'customer_id' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'customer_name' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE customer_name IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'age' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE age IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'gender' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE gender IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'city' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE city IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'product_type' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE product_type IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'loan_amount' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE loan_amount IS NULL OR isnan(loan_amount)) AS violations FROM loan_book
    UNION ALL
    SELECT 'interest_rate' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE interest_rate IS NULL OR isnan(interest_rate)) AS violations FROM loan_book
    UNION ALL
    SELECT 'tenure_months' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE tenure_months IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'disbursement_date' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE disbursement_date IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'due_date' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE due_date IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'payment_date' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE payment_date IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'emi_amount' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE emi_amount IS NULL OR isnan(emi_amount)) AS violations FROM loan_book
    UNION ALL
    SELECT 'amount_paid' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE amount_paid IS NULL OR isnan(amount_paid)) AS violations FROM loan_book
    UNION ALL
    SELECT 'dpd' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE dpd IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'branch_id' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE branch_id IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'branch_name' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE branch_name IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'agent_id' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE agent_id IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'agent_name' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE agent_name IS NULL) AS violations FROM loan_book
    UNION ALL
    SELECT 'loan_status' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE loan_status IS NULL) AS violations FROM loan_book

)
)
UNION ALL
SELECT check_id, rule, rows_checked, violations, passed FROM (
SELECT 'V2' AS check_id, 'duplicate_loan_id' AS rule, count(*) AS rows_checked,
       count(*) - count(DISTINCT loan_id) AS violations, count(*) - count(DISTINCT loan_id) = 0 AS passed
FROM loan_book
)
UNION ALL
SELECT check_id, rule, rows_checked, violations, passed FROM (
SELECT 'V3' AS check_id, rule, rows_checked, violations, violations = 0 AS passed FROM (
    SELECT 'npa_dpd_below_91' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE CASE lower(trim(loan_status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed' WHEN 'npa' THEN 'NPA' WHEN 'written-off' THEN 'Written-Off' END = 'NPA' AND dpd < 91) AS violations FROM loan_book
    UNION ALL
    SELECT 'written_off_dpd_below_91', count(*), count(*) FILTER (WHERE CASE lower(trim(loan_status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed' WHEN 'npa' THEN 'NPA' WHEN 'written-off' THEN 'Written-Off' END = 'Written-Off' AND dpd < 91) FROM loan_book
    UNION ALL
    SELECT 'closed_dpd_above_0', count(*), count(*) FILTER (WHERE CASE lower(trim(loan_status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed' WHEN 'npa' THEN 'NPA' WHEN 'written-off' THEN 'Written-Off' END = 'Closed' AND dpd > 0) FROM loan_book
)
)
UNION ALL
SELECT check_id, rule, rows_checked, violations, passed FROM (
SELECT 'V4' AS check_id, rule, rows_checked, violations, violations = 0 AS passed FROM (
    SELECT 'unpaid_with_amount' AS rule, count(*) AS rows_checked,
           count(*) FILTER (WHERE payment_date IS NULL AND amount_paid > 0 AND NOT isnan(amount_paid)) AS violations FROM loan_book
    UNION ALL
    SELECT 'paid_without_amount', count(*), count(*) FILTER (WHERE payment_date IS NOT NULL AND amount_paid = 0) FROM loan_book
)
)
UNION ALL
SELECT check_id, rule, rows_checked, violations, passed FROM (
SELECT 'V5' AS check_id, 'disbursement_in_range' AS rule, count(*) AS rows_checked,
       count(*) FILTER (WHERE disbursement_date < DATE '2022-01-01' OR disbursement_date > DATE '2023-12-31') AS violations,
       count(*) FILTER (WHERE disbursement_date < DATE '2022-01-01' OR disbursement_date > DATE '2023-12-31') = 0 AS passed,
       min(disbursement_date) AS earliest_date, max(disbursement_date) AS latest_date
FROM loan_book
)
UNION ALL
SELECT check_id, rule, rows_checked, violations, passed FROM (
SELECT 'V6' AS check_id, rule, rows_checked, violations, violations = 0 AS passed FROM (
    SELECT 'dpd_negative' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE dpd < 0) AS violations FROM loan_book
    UNION ALL
    SELECT 'dpd_above_365', count(*), count(*) FILTER (WHERE dpd > 365) FROM loan_book
)
)
UNION ALL
SELECT check_id, rule, rows_checked, violations, passed FROM (
SELECT 'V8' AS check_id, p.product_type AS rule, coalesce(a.n, 0) AS rows_checked, coalesce(a.bad, 0) AS violations,
       coalesce(a.bad, 0) = 0 AS passed, a.min_seen, a.max_seen
FROM product_master p
LEFT JOIN (
    SELECT p2.product_id, count(*) AS n,
           count(*) FILTER (WHERE l.amt < p2.min_amount OR l.amt > p2.max_amount) AS bad,
           min(l.amt) AS min_seen, max(l.amt) AS max_seen
    FROM (SELECT product_type, CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS amt FROM loan_book) l
    JOIN product_master p2 ON lower(trim(l.product_type)) = lower(trim(p2.product_type))
    GROUP BY p2.product_id
) a ON a.product_id = p.product_id
)
