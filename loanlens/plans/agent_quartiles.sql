-- Agent scorecard per agent and branch with overall quartile, rank and label.
SELECT agent_id, agent_name, branch_name, region, assigned_loans, delinquent_loans, npa_loans,
       (sign(paid) * ((2 * abs(paid) + 100) // 200))::DOUBLE AS recovered_amount,
       ((2 * emi + 100) // 200)::DOUBLE AS total_emi_due,
       rate::DOUBLE / 100 AS recovery_rate_pct,
       ((20000 * npa_loans::HUGEINT + assigned_loans) // (2 * assigned_loans::HUGEINT))::DOUBLE / 100 AS agent_npa_rate_pct,
       ((20000 * delinquent_loans::HUGEINT + assigned_loans) // (2 * assigned_loans::HUGEINT))::DOUBLE / 100 AS agent_delinquency_rate_pct,
       CASE WHEN delinquent_loans = 0 THEN NULL ELSE ((20 * overdue + delinquent_loans) // (2 * delinquent_loans::HUGEINT))::DOUBLE / 10 END AS avg_dpd_on_delinquent,
       quartile AS performance_quartile, overall_rank,
       CASE quartile WHEN 1 THEN 'Q1 - Top Performer' WHEN 2 THEN 'Q2 - Above Average' WHEN 3 THEN 'Q3 - Below Average' ELSE 'Q4 - Needs Coaching' END AS performance_label
FROM (
    SELECT *, (ntile(4) OVER (ORDER BY rate DESC NULLS LAST, agent_id, branch_name))::INTEGER AS quartile,
           (rank() OVER (ORDER BY rate DESC NULLS LAST))::INTEGER AS overall_rank
    FROM (
        SELECT *, CASE WHEN emi = 0 THEN NULL ELSE sign(paid) * ((20000 * abs(paid) + emi) // (2 * emi)) END AS rate FROM (
            SELECT b.agent_id, b.agent_name, m.branch_name, m.region, count(*) AS assigned_loans,
                   count(*) FILTER (WHERE b.dpd > 0) AS delinquent_loans, count(*) FILTER (WHERE b.dpd >= 91) AS npa_loans,
                   sum(round(b.amount_paid * 100)::HUGEINT) AS paid, sum(round(b.emi_amount * 100)::HUGEINT) AS emi,
                   coalesce(sum(b.dpd::HUGEINT) FILTER (WHERE b.dpd > 0), 0) AS overdue
            FROM staged_book b JOIN branch_master m ON b.branch_id = m.branch_id
            GROUP BY b.agent_id, b.agent_name, m.branch_name, m.region
        )
    )
)
