-- The staged loan-by-month history in DuckDB: latest load per loan and due
-- month, conflicting or DPD-less months left out, labels canonical where they
-- match. Reads loan_months and product_master.
SELECT w.loan_id, w.year_month, w.customer_id, coalesce(p.product_type, w.product_type) AS product_type,
       w.branch_id, w.agent_id, w.agent_name, w.disbursement_date, w.due_date, w.loan_amount, w.emi_amount,
       w.amount_paid, w.payment_date, w.dpd,
       coalesce(CASE lower(trim(w.loan_status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed'
                     WHEN 'npa' THEN 'NPA' WHEN 'written-off' THEN 'Written-Off' END, w.loan_status) AS loan_status,
       w.loaded_at
FROM (
    SELECT * EXCLUDE (_n) FROM (
        SELECT *, count(*) OVER (PARTITION BY loan_id, year_month) AS _n FROM (
            SELECT * EXCLUDE (_mx) FROM (
                SELECT *, max(loaded_at) OVER (PARTITION BY loan_id, year_month) AS _mx FROM (
                    SELECT DISTINCT loan_id, customer_id, product_type, branch_id, agent_id, agent_name,
                           disbursement_date, due_date,
                           CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
                           CASE WHEN isnan(emi_amount) THEN NULL ELSE emi_amount END AS emi_amount,
                           CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid,
                           payment_date, dpd, loan_status, loaded_at, strftime(due_date, '%Y-%m') AS year_month
                    FROM loan_months
                )
            ) WHERE loaded_at = _mx
        )
    ) WHERE _n = 1
) w
LEFT JOIN product_master p ON lower(trim(w.product_type)) = lower(trim(p.product_type))
WHERE w.dpd IS NOT NULL
