-- Each loan's latest known state at the latest history month.
SELECT loan_id, year_month, dpd, CASE WHEN dpd = 0 THEN 'Current' WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0' WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1' WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2' WHEN dpd >= 91 THEN 'NPA' END AS dpd_bucket, amount_paid, loan_status,
       ((CAST(left(as_of, 4) AS INTEGER) - CAST(left(year_month, 4) AS INTEGER)) * 12
        + CAST(right(as_of, 2) AS INTEGER) - CAST(right(year_month, 2) AS INTEGER))::INTEGER AS months_since_update
FROM (
    SELECT h.*, (SELECT max(year_month) FROM staged_history) AS as_of,
           row_number() OVER (PARTITION BY loan_id ORDER BY year_month DESC) AS rn
    FROM staged_history h
)
WHERE rn = 1
