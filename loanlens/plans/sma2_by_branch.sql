-- SMA-2 exposure, days left, critical count and potential loss per branch.
SELECT branch_name, region, n AS sma2_loan_count, ((2 * cents + 100) // 200)::DOUBLE AS sma2_exposure,
       ((20 * dpd_sum + n) // (2 * n))::DOUBLE / 10 AS avg_dpd, min_days AS min_days_to_npa, max_days AS max_days_to_npa,
       critical AS critical_count, ((2 * 60 * cents + 10000) // 20000)::DOUBLE AS potential_loss_exposure
FROM (
    SELECT m.branch_name, m.region, count(*)::HUGEINT AS n, sum(round(b.loan_amount * 100)::HUGEINT) AS cents,
           sum(b.dpd)::HUGEINT AS dpd_sum, min(90 - b.dpd) AS min_days, max(90 - b.dpd) AS max_days,
           count(*) FILTER (WHERE 90 - b.dpd <= 5) AS critical
    FROM staged_book b JOIN branch_master m ON b.branch_id = m.branch_id
    WHERE b.dpd BETWEEN 61 AND 90
    GROUP BY m.branch_name, m.region
)
