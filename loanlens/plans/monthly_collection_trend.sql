-- Per known branch and history month: EMIs due, amounts collected and collection rate.
SELECT branch_id, branch_name, year_month, loan_months, paying_loan_months,
       emi::DOUBLE / 100 AS emi_due, paid::DOUBLE / 100 AS collected,
       CASE WHEN emi = 0 THEN NULL ELSE (sign(paid) * sign(emi) * ((20000 * abs(paid) + abs(emi)) // (2 * abs(emi))))::DOUBLE / 100 END AS collection_rate_pct
FROM (
    SELECT h.branch_id, m.branch_name, h.year_month, count(*) AS loan_months,
           count(*) FILTER (WHERE h.amount_paid > 0) AS paying_loan_months,
           sum(round(h.emi_amount * 100)::HUGEINT) AS emi, sum(round(h.amount_paid * 100)::HUGEINT) AS paid
    FROM staged_history h JOIN branch_master m ON h.branch_id = m.branch_id
    GROUP BY h.branch_id, m.branch_name, h.year_month
)
