-- Loan count and exposure per product and DPD bucket of the staged book.
SELECT product_type, dpd_bucket, count(*) AS loan_count,
       ((2 * sum(round(loan_amount * 100)::HUGEINT) + 100) // 200)::DOUBLE AS total_exposure
FROM (SELECT *, CASE WHEN dpd = 0 THEN 'Current' WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0' WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1' WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2' WHEN dpd >= 91 THEN 'NPA' END AS dpd_bucket FROM staged_book)
GROUP BY product_type, dpd_bucket
