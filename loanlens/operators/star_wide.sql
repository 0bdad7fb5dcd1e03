-- The ten lowest loan ids joined to customer, product, branch and due-date calendar.
SELECT b.loan_id, c.customer_name, c.city, b.product_type, p.risk_category, m.branch_name, m.region,
       strftime(b.due_date, '%B') AS month_name, year(b.due_date)::INTEGER AS year,
       b.loan_amount::DECIMAL(18, 2)::DOUBLE AS loan_amount, b.dpd, b.loan_status
FROM staged_book b
JOIN (SELECT customer_id, arg_min(customer_name, loan_id) AS customer_name, arg_min(city, loan_id) AS city
      FROM staged_book GROUP BY customer_id) c ON b.customer_id = c.customer_id
JOIN product_master p ON b.product_type = p.product_type
JOIN branch_master m ON b.branch_id = m.branch_id
ORDER BY b.loan_id
LIMIT 10
