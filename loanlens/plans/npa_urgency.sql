-- Days left, urgency and potential loss of each staged SMA-2 loan.
SELECT loan_id, dpd, 90 - dpd AS days_to_npa,
       CASE WHEN 90 - dpd <= 5 THEN 'CRITICAL' WHEN 90 - dpd <= 15 THEN 'HIGH' WHEN 90 - dpd <= 25 THEN 'MEDIUM' ELSE 'WATCH' END AS urgency_tier,
       (round(loan_amount * 100)::HUGEINT * 60)::DOUBLE / 10000 AS potential_loss_if_npa
FROM staged_book
WHERE dpd BETWEEN 61 AND 90
