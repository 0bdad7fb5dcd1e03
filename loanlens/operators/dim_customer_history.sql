-- The customer dimension at each extract time of a customer's loans, equal neighbours joined into periods.
WITH rows AS (
    SELECT DISTINCT * REPLACE (CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
                               CASE WHEN isnan(interest_rate) THEN NULL ELSE interest_rate END AS interest_rate,
                               CASE WHEN isnan(emi_amount) THEN NULL ELSE emi_amount END AS emi_amount,
                               CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid)
    FROM loan_book
), judged AS (
    SELECT r.*, count(*) OVER (PARTITION BY loan_id, extract_ts) = 1
           AND EXISTS (FROM product_master p WHERE lower(trim(p.product_type)) = lower(trim(r.product_type)))
           AND EXISTS (FROM branch_master b WHERE b.branch_id = r.branch_id)
           AND coalesce(lower(trim(loan_status)) IN ('active', 'closed', 'npa', 'written-off'), false)
           AND coalesce(disbursement_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' AND due_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31', false)
           AND customer_name IS NOT NULL AND age IS NOT NULL AND gender IS NOT NULL AND city IS NOT NULL AND loan_amount IS NOT NULL
           AND emi_amount IS NOT NULL AND amount_paid IS NOT NULL AND dpd IS NOT NULL AND agent_id IS NOT NULL AND agent_name IS NOT NULL
           AND coalesce(length(loan_id) <= 20 AND length(customer_id) <= 20 AND length(agent_id) <= 20 AND length(gender) <= 10 AND length(city) <= 50
                        AND length(customer_name) <= 100 AND length(agent_name) <= 100, false)
           AND coalesce(length(branch_name), 0) <= 100 AS accepted
    FROM rows r
), versions AS (
    SELECT *, lead(extract_ts) OVER (PARTITION BY loan_id ORDER BY extract_ts) AS until
    FROM (SELECT DISTINCT ON (loan_id, extract_ts) * FROM judged)
), moments AS (
    SELECT DISTINCT customer_id, unnest([extract_ts, until]) AS t FROM versions WHERE accepted
), states AS (
    SELECT m.customer_id, m.t, count(v.loan_id) > 0 AS present, arg_min({'n': customer_name, 'a': age, 'g': gender, 'c': city}, v.loan_id) AS s
    FROM moments m LEFT JOIN versions v ON v.customer_id = m.customer_id AND v.accepted AND v.extract_ts <= m.t AND coalesce(v.until > m.t, true)
    WHERE m.t IS NOT NULL GROUP BY ALL
), changes AS (
    SELECT * FROM (SELECT *, lag(s) OVER w AS before, lag(present) OVER w AS was FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY t))
    WHERE was IS NULL OR was <> present OR s IS DISTINCT FROM before
)
SELECT customer_id, s.n AS customer_name, s.a AS age, s.g AS gender, s.c AS city, t AS valid_from, valid_to
FROM (SELECT *, lead(t) OVER (PARTITION BY customer_id ORDER BY t) AS valid_to FROM changes) WHERE present
