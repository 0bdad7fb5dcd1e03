-- Loans, exposure, DPD statistics and shares per bucket of the staged book.
SELECT dpd_bucket, loan_count, cents::DOUBLE / 100 AS total_exposure,
       sign(dpd_sum) * ((20 * abs(dpd_sum) + loan_count) // (2 * loan_count))::DOUBLE / 10 AS avg_dpd,
       ((2000 * loan_count + all_loans) // (2 * all_loans))::DOUBLE / 10 AS portfolio_share_pct,
       CASE WHEN all_cents = 0 THEN NULL ELSE ((2000 * cents + all_cents) // (2 * all_cents))::DOUBLE / 10 END AS exposure_share_pct,
       min_dpd, max_dpd
FROM (
    SELECT *, sum(loan_count) OVER () AS all_loans, sum(cents) OVER () AS all_cents FROM (
        SELECT CASE WHEN dpd = 0 THEN 'Current' WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0' WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1'
                    WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2' WHEN dpd >= 91 THEN 'NPA' ELSE 'Unknown' END AS dpd_bucket,
               count(*)::HUGEINT AS loan_count, sum(round(loan_amount * 100)::HUGEINT) AS cents,
               sum(dpd)::HUGEINT AS dpd_sum, min(dpd) AS min_dpd, max(dpd) AS max_dpd
        FROM staged_book GROUP BY 1
    )
)
