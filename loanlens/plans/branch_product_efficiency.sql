-- Collection efficiency and count-based PAR per branch and product.
SELECT m.branch_name, m.region, b.product_type, count(*) AS total_loans,
       count(*) FILTER (WHERE b.amount_paid > 0) AS collected_loans,
       ((20000 * count(*) FILTER (WHERE b.amount_paid > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT))::DOUBLE / 100 AS collection_efficiency_pct,
       ((20000 * count(*) FILTER (WHERE b.dpd > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT))::DOUBLE / 100 AS par_pct,
       count(*) FILTER (WHERE b.dpd >= 91) AS npa_count
FROM staged_book b JOIN branch_master m ON b.branch_id = m.branch_id
GROUP BY m.branch_name, m.region, b.product_type
