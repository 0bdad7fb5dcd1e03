-- Every staged SMA-2 loan with customer, product, branch, agent, urgency and potential loss.
SELECT b.loan_id, c.customer_name, c.city, b.product_type, p.risk_category, m.branch_name, m.region, b.agent_name,
       ((2 * round(b.loan_amount * 100)::HUGEINT + 100) // 200)::DOUBLE AS loan_amount,
       ((2 * round(b.emi_amount * 100)::HUGEINT + 100) // 200)::DOUBLE AS emi_amount,
       b.dpd, 90 - b.dpd AS days_to_npa,
       CASE WHEN 90 - b.dpd <= 5 THEN 'CRITICAL' WHEN 90 - b.dpd <= 15 THEN 'HIGH' WHEN 90 - b.dpd <= 25 THEN 'MEDIUM' ELSE 'WATCH' END AS urgency_tier,
       ((2 * 60 * round(b.loan_amount * 100)::HUGEINT + 10000) // 20000)::DOUBLE AS potential_loss_if_npa,
       b.loan_status
FROM staged_book b
JOIN (SELECT customer_id, arg_min(customer_name, loan_id) AS customer_name, arg_min(city, loan_id) AS city
      FROM staged_book GROUP BY customer_id) c ON b.customer_id = c.customer_id
JOIN product_master p ON b.product_type = p.product_type
JOIN branch_master m ON b.branch_id = m.branch_id
WHERE b.dpd BETWEEN 61 AND 90
