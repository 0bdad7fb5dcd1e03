-- Per agent and history month: loan-months, paying ones, EMIs due, collected and rate.
SELECT agent_id, year_month, loan_months, paying_loan_months, emi::DOUBLE / 100 AS emi_due, paid::DOUBLE / 100 AS collected,
       CASE WHEN emi = 0 THEN NULL ELSE (sign(paid) * sign(emi) * ((20000 * abs(paid) + abs(emi)) // (2 * abs(emi))))::DOUBLE / 100 END AS collection_rate_pct
FROM (
    SELECT agent_id, year_month, count(*) AS loan_months, count(*) FILTER (WHERE amount_paid > 0) AS paying_loan_months,
           sum(round(emi_amount * 100)::HUGEINT) AS emi, sum(round(amount_paid * 100)::HUGEINT) AS paid
    FROM staged_history GROUP BY agent_id, year_month
)
