-- The staged loan book in DuckDB: latest version per loan, canonical labels,
-- and only winners that pass every load rule. Reads loan_book,
-- product_master and branch_master.
SELECT loan_id, customer_id, customer_name, age, gender, city, product_type, loan_amount, interest_rate,
       tenure_months, disbursement_date, due_date, payment_date, emi_amount, amount_paid, dpd, branch_id,
       branch_name, agent_id, agent_name, loan_status, extract_ts
FROM (
    SELECT w.* REPLACE (p.product_type AS product_type,
                        CASE lower(trim(w.loan_status)) WHEN 'active' THEN 'Active' WHEN 'closed' THEN 'Closed'
                             WHEN 'npa' THEN 'NPA' WHEN 'written-off' THEN 'Written-Off' END AS loan_status),
           p.product_id AS _pid, b.branch_id AS _bid
    FROM (
        SELECT * EXCLUDE (_n) FROM (
            SELECT *, count(*) OVER (PARTITION BY loan_id) AS _n FROM (
                SELECT * EXCLUDE (_mx) FROM (
                    SELECT *, max(extract_ts) OVER (PARTITION BY loan_id) AS _mx FROM (
                        SELECT DISTINCT loan_id, customer_id, customer_name, age, gender, city, product_type,
                               CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
                               CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
                               tenure_months, disbursement_date, due_date, payment_date,
                               CASE WHEN isnan(emi_amount) THEN NULL ELSE emi_amount END AS emi_amount,
                               CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid,
                               dpd, branch_id, branch_name, agent_id, agent_name, loan_status, extract_ts
                        FROM loan_book
                    )
                ) WHERE extract_ts = _mx
            )
        ) WHERE _n = 1
    ) w
    LEFT JOIN product_master p ON lower(trim(w.product_type)) = lower(trim(p.product_type))
    LEFT JOIN (SELECT DISTINCT branch_id FROM branch_master) b ON w.branch_id = b.branch_id
)
WHERE _pid IS NOT NULL AND loan_status IS NOT NULL AND _bid IS NOT NULL
  AND disbursement_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
  AND due_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'
  AND loan_id IS NOT NULL AND customer_id IS NOT NULL AND customer_name IS NOT NULL AND age IS NOT NULL
  AND gender IS NOT NULL AND city IS NOT NULL AND loan_amount IS NOT NULL AND emi_amount IS NOT NULL
  AND amount_paid IS NOT NULL AND dpd IS NOT NULL AND agent_id IS NOT NULL AND agent_name IS NOT NULL
  AND extract_ts IS NOT NULL
  AND length(loan_id) <= 20 AND length(customer_id) <= 20 AND length(agent_id) <= 20
  AND length(branch_id) <= 10 AND length(gender) <= 10 AND length(city) <= 50 AND length(product_type) <= 50
  AND length(loan_status) <= 20 AND length(customer_name) <= 100 AND length(agent_name) <= 100
  AND coalesce(length(branch_name), 0) <= 100
