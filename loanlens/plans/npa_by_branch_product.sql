-- Non-performing loans per branch (from the branch list) and product.
SELECT m.branch_name, m.region, b.product_type, count(*) AS npa_loan_count,
       ((2 * sum(round(b.loan_amount * 100)::HUGEINT) + 100) // 200)::DOUBLE AS npa_exposure,
       ((2 * sum(b.dpd)::HUGEINT + count(*)) // (2 * count(*)))::DOUBLE AS avg_dpd_in_npa
FROM staged_book b JOIN branch_master m ON b.branch_id = m.branch_id
WHERE b.dpd >= 91
GROUP BY m.branch_name, m.region, b.product_type
