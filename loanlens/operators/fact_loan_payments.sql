-- One fact row per staged loan with product surrogate id and yyyymmdd date keys.
SELECT b.loan_id, b.customer_id, p.product_id, b.branch_id,
       (year(b.due_date) * 10000 + month(b.due_date) * 100 + day(b.due_date))::INTEGER AS due_date_id,
       (year(b.disbursement_date) * 10000 + month(b.disbursement_date) * 100 + day(b.disbursement_date))::INTEGER AS disbursement_date_id,
       b.loan_amount::DECIMAL(18, 2) AS loan_amount, b.emi_amount::DECIMAL(18, 2) AS emi_amount,
       b.amount_paid::DECIMAL(18, 2) AS amount_paid, b.dpd, b.loan_status, b.agent_id, b.agent_name
FROM staged_book b JOIN product_master p ON b.product_type = p.product_type
