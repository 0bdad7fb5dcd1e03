-- Per due month: restated loan-months, and those whose versions changed DPD or amount paid.
SELECT year_month, count(*) AS restated_loan_months, count(*) FILTER (WHERE dpds >= 2) AS dpd_changed,
       count(*) FILTER (WHERE paids >= 2) AS paid_changed
FROM (
    SELECT loan_id, year_month, count(*) AS versions, count(DISTINCT dpd) AS dpds, count(DISTINCT amount_paid) AS paids
    FROM (
        SELECT DISTINCT loan_id, customer_id, product_type, branch_id, agent_id, agent_name, disbursement_date, due_date,
               CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
               CASE WHEN isnan(emi_amount) THEN NULL ELSE emi_amount END AS emi_amount,
               CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid,
               payment_date, dpd, loan_status, loaded_at, strftime(due_date, '%Y-%m') AS year_month
        FROM loan_months
    )
    GROUP BY loan_id, year_month
)
WHERE versions >= 2
GROUP BY year_month
