-- Raw product texts that match no listed product, with row and loan counts.
SELECT l.product_type, count(*) AS row_count, count(DISTINCT l.loan_id) AS loan_count
FROM loan_book l LEFT JOIN product_master p ON lower(trim(l.product_type)) = lower(trim(p.product_type))
WHERE p.product_id IS NULL
GROUP BY l.product_type
