-- Branch collection scorecard with ranks on rounded rates and a label.
SELECT branch_name, region, total_loans, collected_loans, delinquent_loans, npa_loans,
       ((2 * cents + 100) // 200)::DOUBLE AS total_exposure,
       (sign(paid) * ((2 * abs(paid) + 100) // 200))::DOUBLE AS total_collected,
       eff::DOUBLE / 100 AS collection_efficiency_pct,
       CASE WHEN emi = 0 THEN NULL ELSE (sign(paid) * ((20000 * abs(paid) + emi) // (2 * emi)))::DOUBLE / 100 END AS emi_collection_rate_pct,
       par::DOUBLE / 100 AS par_pct,
       ((20000 * npa_loans::HUGEINT + total_loans) // (2 * total_loans::HUGEINT))::DOUBLE / 100 AS npa_rate_pct,
       CASE WHEN cents = 0 THEN NULL ELSE ((20000 * risk + cents) // (2 * cents))::DOUBLE / 100 END AS exposure_at_risk_pct,
       CASE WHEN delinquent_loans = 0 THEN NULL ELSE ((20 * overdue + delinquent_loans) // (2 * delinquent_loans::HUGEINT))::DOUBLE / 10 END AS avg_dpd_delinquent,
       efficiency_rank, par_rank,
       CASE WHEN efficiency_rank <= 3 THEN 'Top Performer' WHEN efficiency_rank >= 8 THEN 'Needs Attention' ELSE 'Average' END AS performance_label
FROM (
    SELECT *, (rank() OVER (ORDER BY eff DESC))::INTEGER AS efficiency_rank, (rank() OVER (ORDER BY par ASC))::INTEGER AS par_rank
    FROM (
        SELECT m.branch_id, m.branch_name, m.region, count(*) AS total_loans,
               count(*) FILTER (WHERE b.amount_paid > 0) AS collected_loans,
               count(*) FILTER (WHERE b.dpd > 0) AS delinquent_loans,
               count(*) FILTER (WHERE b.dpd >= 91) AS npa_loans,
               sum(round(b.loan_amount * 100)::HUGEINT) AS cents,
               sum(round(b.amount_paid * 100)::HUGEINT) AS paid,
               sum(round(b.emi_amount * 100)::HUGEINT) AS emi,
               coalesce(sum(round(b.loan_amount * 100)::HUGEINT) FILTER (WHERE b.dpd > 0), 0) AS risk,
               coalesce(sum(b.dpd::HUGEINT) FILTER (WHERE b.dpd > 0), 0) AS overdue,
               (20000 * count(*) FILTER (WHERE b.amount_paid > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT) AS eff,
               (20000 * count(*) FILTER (WHERE b.dpd > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT) AS par
        FROM staged_book b JOIN branch_master m ON b.branch_id = m.branch_id
        GROUP BY m.branch_id, m.branch_name, m.region
    )
)
