-- Per loan and month: instalments due so far against all payments so far, and the first instalment they leave unpaid.
WITH months AS (
    SELECT loan_id, year_month, due_date, dpd,
           sum(coalesce(round(emi_amount::DECIMAL(18,2), 2), 0)) OVER so_far AS due,
           sum(coalesce(round(amount_paid::DECIMAL(18,2), 2), 0)) OVER so_far AS paid
    FROM staged_history
    WINDOW so_far AS (PARTITION BY loan_id ORDER BY year_month ROWS UNBOUNDED PRECEDING)
), unpaid AS (
    SELECT m.loan_id, m.year_month, arg_min(e.due_date, e.year_month) AS oldest
    FROM months m JOIN months e ON e.loan_id = m.loan_id AND e.year_month <= m.year_month AND e.due > m.paid
    GROUP BY ALL
)
SELECT loan_id, year_month, greatest(due - paid, 0)::DOUBLE AS arrears, oldest AS oldest_unpaid_due,
       coalesce(last_day((year_month || '-01')::DATE) - oldest, 0)::INTEGER AS computed_dpd, dpd AS keyed_dpd,
       (coalesce(last_day((year_month || '-01')::DATE) - oldest, 0) - dpd)::INTEGER AS dpd_difference
FROM months LEFT JOIN unpaid USING (loan_id, year_month)
