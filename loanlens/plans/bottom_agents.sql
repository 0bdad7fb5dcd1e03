-- The five agent-branch pairs with the worst recovery rate; rank 1 is the worst.
SELECT category, agent_rank, agent_name, branch_name, assigned_loans, recovered_amount, recovery_rate_pct FROM (
    SELECT 'Bottom 5' AS category, (rank() OVER (ORDER BY r ASC NULLS LAST))::INTEGER AS agent_rank, agent_name, branch_name,
           assigned_loans, (sign(paid) * ((2 * abs(paid) + 100) // 200))::DOUBLE AS recovered_amount,
           CASE WHEN emi = 0 THEN NULL ELSE (sign(paid) * ((20000 * abs(paid) + emi) // (2 * emi)))::DOUBLE / 100 END AS recovery_rate_pct,
           r, agent_id
    FROM (
        SELECT *, CASE WHEN emi = 0 THEN NULL ELSE paid::DOUBLE / emi::DOUBLE END AS r FROM (
            SELECT b.agent_id, b.agent_name, m.branch_name, count(*) AS assigned_loans,
                   sum(round(b.amount_paid * 100)::HUGEINT) AS paid, sum(round(b.emi_amount * 100)::HUGEINT) AS emi
            FROM staged_book b JOIN branch_master m ON b.branch_id = m.branch_id
            GROUP BY b.agent_id, b.agent_name, m.branch_name
        )
    )
    ORDER BY r ASC NULLS LAST, agent_id, branch_name
    LIMIT 5
)
