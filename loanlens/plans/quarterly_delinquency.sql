-- Delinquency, NPA and PAR rates per due quarter, with the previous quarter's rate.
SELECT year_quarter, total_loans, delinquent_loans, npa_loans, rate::DOUBLE / 100 AS delinquency_rate_pct,
       ((20000 * npa_loans::HUGEINT + total_loans) // (2 * total_loans::HUGEINT))::DOUBLE / 100 AS npa_rate_pct,
       CASE WHEN cents = 0 THEN NULL ELSE ((20000 * risk_cents + cents) // (2 * cents))::DOUBLE / 100 END AS par_pct,
       (lag(rate) OVER (ORDER BY year_quarter))::DOUBLE / 100 AS prev_quarter_rate
FROM (
    SELECT year(due_date)::VARCHAR || '-Q' || quarter(due_date)::VARCHAR AS year_quarter, count(*) AS total_loans,
           count(*) FILTER (WHERE dpd > 0) AS delinquent_loans, count(*) FILTER (WHERE dpd >= 91) AS npa_loans,
           (20000 * count(*) FILTER (WHERE dpd > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT) AS rate,
           sum(round(loan_amount * 100)::HUGEINT) AS cents,
           coalesce(sum(round(loan_amount * 100)::HUGEINT) FILTER (WHERE dpd > 0), 0) AS risk_cents
    FROM staged_book GROUP BY 1
)
