-- From/to bucket transition counts over all months as a share of the from-bucket.
SELECT from_bucket, to_bucket, loan_count,
       ((2000 * loan_count::HUGEINT + total) // (2 * total))::DOUBLE / 10 AS transition_pct
FROM (
    SELECT *, sum(loan_count) OVER (PARTITION BY from_bucket)::HUGEINT AS total FROM (
        SELECT prior_bucket AS from_bucket, current_bucket AS to_bucket, count(*) AS loan_count
        FROM transitions GROUP BY 1, 2
    )
)
