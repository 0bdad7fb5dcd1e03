-- Loans, exposure, mean DPD and shares per risk tier with the action it requires.
SELECT risk_tier, loan_count, ((2 * cents + 100) // 200)::DOUBLE AS total_exposure,
       sign(dpd_sum) * ((20 * abs(dpd_sum) + loan_count) // (2 * loan_count))::DOUBLE / 10 AS avg_dpd,
       ((2000 * loan_count + all_loans) // (2 * all_loans))::DOUBLE / 10 AS portfolio_share_pct,
       CASE WHEN all_cents = 0 THEN NULL ELSE ((2000 * cents + all_cents) // (2 * all_cents))::DOUBLE / 10 END AS exposure_share_pct,
       action_required
FROM (
    SELECT *, sum(loan_count) OVER () AS all_loans, sum(cents) OVER () AS all_cents FROM (
        SELECT CASE WHEN dpd = 0 THEN '1 - Current' WHEN dpd BETWEEN 1 AND 30 THEN '2 - SMA-0 Watch'
                    WHEN dpd BETWEEN 31 AND 60 THEN '3 - SMA-1 Stressed' WHEN dpd BETWEEN 61 AND 90 THEN '4 - SMA-2 Critical'
                    WHEN dpd >= 91 THEN '5 - NPA Loss Asset' END AS risk_tier,
               CASE WHEN dpd = 0 THEN 'No action needed' WHEN dpd BETWEEN 1 AND 30 THEN 'Soft reminder calls'
                    WHEN dpd BETWEEN 31 AND 60 THEN 'Field collection visit' WHEN dpd BETWEEN 61 AND 90 THEN 'URGENT - Legal notice + calls'
                    WHEN dpd >= 91 THEN 'Legal recovery / write-off' END AS action_required,
               count(*)::HUGEINT AS loan_count, sum(round(loan_amount * 100)::HUGEINT) AS cents, sum(dpd)::HUGEINT AS dpd_sum
        FROM staged_book GROUP BY 1, 2
    )
)
