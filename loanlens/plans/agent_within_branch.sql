-- Agent rank and quartile inside each branch by the unrounded recovery rate.
SELECT branch_name, agent_name, assigned_loans,
       (sign(paid) * ((2 * abs(paid) + 100) // 200))::DOUBLE AS recovered_amount, npa_loans,
       CASE WHEN emi = 0 THEN NULL ELSE (sign(paid) * ((20000 * abs(paid) + emi) // (2 * emi)))::DOUBLE / 100 END AS recovery_rate_pct,
       (rank() OVER (PARTITION BY branch_name ORDER BY r DESC NULLS LAST))::INTEGER AS rank_within_branch,
       (ntile(4) OVER (PARTITION BY branch_name ORDER BY r DESC NULLS LAST, agent_id))::INTEGER AS branch_quartile
FROM (
    SELECT *, CASE WHEN emi = 0 THEN NULL ELSE paid::DOUBLE / emi::DOUBLE END AS r FROM (
        SELECT b.agent_id, b.agent_name, m.branch_name, m.region, count(*) AS assigned_loans,
               count(*) FILTER (WHERE b.dpd >= 91) AS npa_loans,
               sum(round(b.amount_paid * 100)::HUGEINT) AS paid, sum(round(b.emi_amount * 100)::HUGEINT) AS emi
        FROM staged_book b JOIN branch_master m ON b.branch_id = m.branch_id
        GROUP BY b.agent_id, b.agent_name, m.branch_name, m.region
    )
)
