-- Per history month and bucket: loan-months, exact exposure and share of the month.
SELECT year_month, dpd_bucket, loan_count, cents::DOUBLE / 100 AS total_exposure,
       ((2000 * loan_count::HUGEINT + total) // (2 * total))::DOUBLE / 10 AS share_pct
FROM (
    SELECT *, sum(loan_count) OVER (PARTITION BY year_month)::HUGEINT AS total FROM (
        SELECT year_month, CASE WHEN dpd = 0 THEN 'Current' WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0' WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1' WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2' WHEN dpd >= 91 THEN 'NPA' END AS dpd_bucket, count(*) AS loan_count, sum(round(loan_amount * 100)::HUGEINT) AS cents
        FROM staged_history GROUP BY 1, 2
    )
)
