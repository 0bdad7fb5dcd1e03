-- Monthly transitions pooled by the quarter of their later month.
SELECT year_quarter, from_bucket, to_bucket, loan_count,
       ((2000 * loan_count::HUGEINT + total) // (2 * total))::DOUBLE / 10 AS transition_pct
FROM (
    SELECT *, sum(loan_count) OVER (PARTITION BY year_quarter, from_bucket)::HUGEINT AS total FROM (
        SELECT left(year_month, 4) || '-Q' || ((right(year_month, 2)::INTEGER + 2) // 3) AS year_quarter,
               prior_bucket AS from_bucket, current_bucket AS to_bucket, count(*) AS loan_count
        FROM transitions GROUP BY 1, 2, 3
    )
)
