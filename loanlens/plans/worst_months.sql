-- Every due month ranked by rounded delinquency rate, worst first.
SELECT year_month, month_name, yr, total_loans, delinquent_loans, rate::DOUBLE / 100 AS delinquency_rate_pct,
       (rank() OVER (ORDER BY rate DESC))::INTEGER AS worst_month_rank
FROM (
    SELECT strftime(due_date, '%Y-%m') AS year_month, strftime(due_date, '%B') AS month_name, year(due_date)::INTEGER AS yr,
           count(*) AS total_loans, count(*) FILTER (WHERE dpd > 0) AS delinquent_loans,
           (20000 * count(*) FILTER (WHERE dpd > 0)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT) AS rate
    FROM staged_book GROUP BY 1, 2, 3
)
