-- The fact after merging every extract row: each row judged on its own, the latest accepted version per
-- loan wins, and loans whose latest accepted versions disagree are held out.
WITH judged AS (
    SELECT l.loan_id, l.customer_id, l.customer_name, l.age, l.gender, l.city, p.product_type, p.product_id,
           CASE WHEN isnan(l.loan_amount) THEN NULL ELSE l.loan_amount END AS loan_amount,
           CASE WHEN isnan(l.interest_rate) THEN NULL ELSE l.interest_rate END AS interest_rate,
           l.tenure_months, l.disbursement_date, l.due_date, l.payment_date,
           CASE WHEN isnan(l.emi_amount) THEN NULL ELSE l.emi_amount END AS emi_amount,
           CASE WHEN isnan(l.amount_paid) THEN NULL ELSE l.amount_paid END AS amount_paid,
           l.dpd, l.branch_id, l.branch_name, l.agent_id, l.agent_name,
           CASE lower(trim(l.loan_status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed'
                WHEN 'npa' THEN 'NPA' WHEN 'written-off' THEN 'Written-Off' END AS loan_status,
           l.extract_ts, b.branch_id AS known_branch
    FROM loan_book l
    LEFT JOIN product_master p ON lower(trim(l.product_type)) = lower(trim(p.product_type))
    LEFT JOIN (SELECT DISTINCT branch_id FROM branch_master) b ON l.branch_id = b.branch_id
), accepted AS (
    SELECT DISTINCT * EXCLUDE (known_branch) FROM judged
    WHERE product_id IS NOT NULL AND loan_status IS NOT NULL AND known_branch IS NOT NULL
      AND disbursement_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
      AND due_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
      AND loan_id IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND age IS NOT NULL
      AND gender IS NOT NULL AND city IS NOT NULL AND loan_amount IS NOT NULL AND emi_amount IS NOT NULL
      AND amount_paid IS NOT NULL AND dpd IS NOT NULL AND agent_id IS NOT NULL AND agent_name IS NOT NULL
      AND extract_ts IS NOT NULL
      AND length(loan_id) <= 20 AND length(customer_id) <= 20 AND length(agent_id) <= 20
      AND length(branch_id) <= 10 AND length(gender) <= 10 AND length(city) <= 50
      AND length(customer_name) <= 100 AND length(agent_name) <= 100 AND coalesce(length(branch_name), 0) <= 100
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY loan_id) AS versions FROM (
        SELECT * EXCLUDE (mx) FROM (SELECT *, max(extract_ts) OVER (PARTITION BY loan_id) AS mx FROM accepted)
        WHERE extract_ts = mx
    )
)
SELECT loan_id, customer_id, product_id, branch_id,
       (year(due_date) * 10000 + month(due_date) * 100 + day(due_date))::INTEGER AS due_date_id,
       (year(disbursement_date) * 10000 + month(disbursement_date) * 100 + day(disbursement_date))::INTEGER AS disbursement_date_id,
       loan_amount::DECIMAL(18, 2) AS loan_amount, emi_amount::DECIMAL(18, 2) AS emi_amount,
       amount_paid::DECIMAL(18, 2) AS amount_paid, dpd, loan_status, agent_id, agent_name
FROM latest WHERE versions = 1
