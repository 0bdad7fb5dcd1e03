-- Audit of the raw monthly snapshots, one count per rule.
WITH raw AS (
    SELECT loan_id, customer_id, product_type, branch_id, agent_id, agent_name, disbursement_date, due_date,
           CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS loan_amount,
           CASE WHEN isnan(emi_amount) THEN NULL ELSE emi_amount END AS emi_amount,
           CASE WHEN isnan(amount_paid) THEN NULL ELSE amount_paid END AS amount_paid,
           payment_date, dpd, loan_status, loaded_at, strftime(due_date, '%Y-%m') AS year_month
    FROM loan_months
), dist AS (SELECT DISTINCT * FROM raw),
per_month AS (
    SELECT loan_id, year_month, count(*) AS versions,
           count(*) FILTER (WHERE loaded_at = mx) AS at_latest
    FROM (SELECT *, max(loaded_at) OVER (PARTITION BY loan_id, year_month) AS mx FROM dist)
    GROUP BY loan_id, year_month
)
SELECT rule, violations FROM (
    SELECT 1 AS k, 'exact_duplicates' AS rule, (SELECT count(*) FROM raw) - (SELECT count(*) FROM dist) AS violations
    UNION ALL SELECT 2, 'restated_loan_months', (SELECT count(*) FROM per_month WHERE versions >= 2)
    UNION ALL SELECT 3, 'tied_versions', (SELECT count(*) FROM per_month WHERE at_latest >= 2)
    UNION ALL SELECT 4, 'null_dpd', (SELECT count(*) FROM raw WHERE dpd IS NULL)
    UNION ALL SELECT 5, 'negative_dpd', (SELECT count(*) FROM raw WHERE dpd < 0)
    UNION ALL SELECT 6, 'negative_payment', (SELECT count(*) FROM raw WHERE amount_paid < 0)
    UNION ALL SELECT 7, 'unknown_product', (SELECT count(*) FROM raw r LEFT JOIN product_master p
                                             ON lower(trim(r.product_type)) = lower(trim(p.product_type)) WHERE p.product_id IS NULL)
    UNION ALL SELECT 8, 'unknown_branch', (SELECT count(*) FROM raw r LEFT JOIN branch_master b ON r.branch_id = b.branch_id
                                            WHERE b.branch_id IS NULL)
    UNION ALL SELECT 9, 'unknown_status', (SELECT count(*) FROM raw WHERE lower(trim(loan_status)) IS NULL
                                            OR lower(trim(loan_status)) NOT IN ('active', 'closed', 'npa', 'written-off'))
    UNION ALL SELECT 10, 'outside_calendar', (SELECT count(*) FROM raw WHERE NOT (due_date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31'))
    UNION ALL SELECT 11, 'orphan_loans', (SELECT count(*) FROM (SELECT DISTINCT loan_id FROM raw) r
                                          WHERE r.loan_id NOT IN (SELECT loan_id FROM loan_book WHERE loan_id IS NOT NULL))
)
