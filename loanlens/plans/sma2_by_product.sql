-- SMA-2 exposure, mean DPD and days left, critical count and potential loss per product.
SELECT product_type, risk_category, n AS sma2_loan_count, ((2 * cents + 100) // 200)::DOUBLE AS sma2_exposure,
       ((20 * dpd_sum + n) // (2 * n))::DOUBLE / 10 AS avg_dpd, ((20 * days_sum + n) // (2 * n))::DOUBLE / 10 AS avg_days_to_npa,
       critical AS critical_count, ((2 * 60 * cents + 10000) // 20000)::DOUBLE AS potential_loss_exposure
FROM (
    SELECT b.product_type, p.risk_category, count(*)::HUGEINT AS n, sum(round(b.loan_amount * 100)::HUGEINT) AS cents,
           sum(b.dpd)::HUGEINT AS dpd_sum, sum(90 - b.dpd)::HUGEINT AS days_sum,
           count(*) FILTER (WHERE 90 - b.dpd <= 5) AS critical
    FROM staged_book b JOIN product_master p ON b.product_type = p.product_type
    WHERE b.dpd BETWEEN 61 AND 90
    GROUP BY b.product_type, p.risk_category
)
