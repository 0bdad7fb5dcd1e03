-- Risk tier and required action of every staged loan.
SELECT loan_id, dpd,
       CASE WHEN dpd = 0 THEN '1 - Current' WHEN dpd BETWEEN 1 AND 30 THEN '2 - SMA-0 Watch'
            WHEN dpd BETWEEN 31 AND 60 THEN '3 - SMA-1 Stressed' WHEN dpd BETWEEN 61 AND 90 THEN '4 - SMA-2 Critical'
            WHEN dpd >= 91 THEN '5 - NPA Loss Asset' END AS risk_tier,
       CASE WHEN dpd = 0 THEN 'No action needed' WHEN dpd BETWEEN 1 AND 30 THEN 'Soft reminder calls'
            WHEN dpd BETWEEN 31 AND 60 THEN 'Field collection visit' WHEN dpd BETWEEN 61 AND 90 THEN 'URGENT - Legal notice + calls'
            WHEN dpd >= 91 THEN 'Legal recovery / write-off' END AS action_required
FROM staged_book
