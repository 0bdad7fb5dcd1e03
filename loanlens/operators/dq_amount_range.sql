-- Per listed product: raw loan amounts outside its inclusive bounds.
SELECT 'V8' AS check_id, p.product_type AS rule, coalesce(a.n, 0) AS rows_checked, coalesce(a.bad, 0) AS violations,
       coalesce(a.bad, 0) = 0 AS passed, a.min_seen, a.max_seen
FROM product_master p
LEFT JOIN (
    SELECT p2.product_id, count(*) AS n,
           count(*) FILTER (WHERE l.amt < p2.min_amount OR l.amt > p2.max_amount) AS bad,
           min(l.amt) AS min_seen, max(l.amt) AS max_seen
    FROM (SELECT product_type, CASE WHEN isnan(loan_amount) THEN NULL ELSE loan_amount END AS amt FROM loan_book) l
    JOIN product_master p2 ON lower(trim(l.product_type)) = lower(trim(p2.product_type))
    GROUP BY p2.product_id
) a ON a.product_id = p.product_id
