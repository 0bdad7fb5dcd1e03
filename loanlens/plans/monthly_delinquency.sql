-- Delinquency and PAR per due month, with the change against the previous month present.
SELECT year_month, total_loans, delinquent_loans, rate::DOUBLE / 100 AS delinquency_rate_pct,
       CASE WHEN cents = 0 THEN NULL ELSE ((20000 * risk_cents + cents) // (2 * cents))::DOUBLE / 100 END AS par_pct,
       prev::DOUBLE / 100 AS prev_month_rate,
       coalesce(rate - prev, 0)::DOUBLE / 100 AS mom_change_pct,
       CASE WHEN prev IS NULL THEN 'Baseline' WHEN rate > prev THEN 'Worsening' WHEN rate < prev THEN 'Improving' ELSE 'Stable' END AS trend_direction
FROM (
    SELECT *, lag(rate) OVER (ORDER BY year_month) AS prev FROM (
        SELECT strftime(due_date, '%Y-%m') AS year_month, count(*) AS total_loans,
               count(*) FILTER (WHERE dpd > 0) AS delinquent_loans,
               (20000 * count(*) FILTER (WHERE dpd > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT) AS rate,
               sum(round(loan_amount * 100)::HUGEINT) AS cents,
               coalesce(sum(round(loan_amount * 100)::HUGEINT) FILTER (WHERE dpd > 0), 0) AS risk_cents
        FROM staged_book GROUP BY 1
    )
)
