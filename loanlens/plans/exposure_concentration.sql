-- Exposure of the largest customers, for every whole percentage of customers.
WITH customers AS (
    SELECT customer_id, sum(loan_amount::DECIMAL(18,2)) AS exposure FROM staged_book GROUP BY customer_id
), ranked AS (
    SELECT exposure, row_number() OVER largest AS customers, sum(exposure) OVER largest AS running, count(*) OVER () AS n, sum(exposure) OVER () AS book
    FROM customers WINDOW largest AS (ORDER BY exposure DESC, customer_id ROWS UNBOUNDED PRECEDING)
)
SELECT top_pct::INTEGER AS top_pct, customers, running::DOUBLE AS exposure, exposure::DOUBLE AS smallest_exposure,
       ((20000 * (100 * running)::HUGEINT + (100 * book)::HUGEINT) // (200 * book)::HUGEINT)::DOUBLE / 100 AS exposure_share_pct
FROM range(1, 101) t(top_pct) JOIN ranked ON customers = (top_pct * n + 99) // 100
