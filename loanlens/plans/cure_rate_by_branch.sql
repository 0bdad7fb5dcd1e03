-- Per branch, the share of delinquent loan-months that improve by the next observed month.
SELECT t.branch_id, m.branch_name, m.region, t.n AS delinquent_transitions, t.cured AS cured_transitions,
       ((20000 * t.cured::HUGEINT + t.n) // (2 * t.n::HUGEINT))::DOUBLE / 100 AS cure_rate_pct
FROM (
    SELECT branch_id, count(*) AS n, count(*) FILTER (WHERE current_rank < prior_rank) AS cured
    FROM transitions WHERE prior_rank >= 2 GROUP BY branch_id
) t LEFT JOIN branch_master m ON t.branch_id = m.branch_id
