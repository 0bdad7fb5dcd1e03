-- Each staged loan-month paired with the loan's previous observed month, with
-- both DPD buckets, their ranks and the movement type. Reads staged_history.
SELECT loan_id, year_month, prior_year_month, loan_amount, dpd, branch_id, agent_id, product_type,
       prior_bucket, current_bucket, prior_rank, current_rank,
       CASE WHEN current_bucket = 'NPA' AND prior_bucket <> 'NPA' THEN 'New NPA'
            WHEN current_rank < prior_rank THEN 'Cured'
            WHEN current_rank = prior_rank THEN 'Stable'
            WHEN current_rank > prior_rank THEN 'Rolled'
            ELSE 'Stable' END AS movement_type
FROM (
    SELECT *,
           CASE WHEN prior_dpd = 0 THEN 'Current' WHEN prior_dpd BETWEEN 1 AND 30 THEN 'SMA-0'
                WHEN prior_dpd BETWEEN 31 AND 60 THEN 'SMA-1' WHEN prior_dpd BETWEEN 61 AND 90 THEN 'SMA-2'
                WHEN prior_dpd >= 91 THEN 'NPA' END AS prior_bucket,
           CASE WHEN dpd = 0 THEN 'Current' WHEN dpd BETWEEN 1 AND 30 THEN 'SMA-0'
                WHEN dpd BETWEEN 31 AND 60 THEN 'SMA-1' WHEN dpd BETWEEN 61 AND 90 THEN 'SMA-2'
                WHEN dpd >= 91 THEN 'NPA' END AS current_bucket,
           CASE WHEN prior_dpd = 0 THEN 1 WHEN prior_dpd BETWEEN 1 AND 30 THEN 2 WHEN prior_dpd BETWEEN 31 AND 60 THEN 3
                WHEN prior_dpd BETWEEN 61 AND 90 THEN 4 WHEN prior_dpd >= 91 THEN 5 END AS prior_rank,
           CASE WHEN dpd = 0 THEN 1 WHEN dpd BETWEEN 1 AND 30 THEN 2 WHEN dpd BETWEEN 31 AND 60 THEN 3
                WHEN dpd BETWEEN 61 AND 90 THEN 4 WHEN dpd >= 91 THEN 5 END AS current_rank
    FROM (
        SELECT *, lag(year_month) OVER w AS prior_year_month, lag(dpd) OVER w AS prior_dpd
        FROM staged_history
        WINDOW w AS (PARTITION BY loan_id ORDER BY year_month)
    )
    WHERE prior_year_month IS NOT NULL
)
WHERE prior_bucket IS NOT NULL
