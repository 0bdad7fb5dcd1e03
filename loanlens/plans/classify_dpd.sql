-- DPD bucket and rank of every staged loan.
SELECT loan_id, dpd, CASE WHEN dpd = 0 THEN 'Current' WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0' WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1' WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2' WHEN dpd >= 91 THEN 'NPA' END AS dpd_bucket, CASE WHEN dpd = 0 THEN 1 WHEN dpd BETWEEN 1 AND 30 THEN 2 WHEN dpd BETWEEN 31 AND 60 THEN 3 WHEN dpd BETWEEN 61 AND 90 THEN 4 WHEN dpd >= 91 THEN 5 END AS bucket_rank
FROM staged_book
