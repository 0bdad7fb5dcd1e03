-- NULL count per source column of the raw extract (NaN counts as NULL); payment_date never fails.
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
