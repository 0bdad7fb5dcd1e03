-- Per due month: rows, rows loaded more than 30 days after month end, longest delay.
SELECT year_month, count(*) AS rows, count(*) FILTER (WHERE delay_us > 30 * 86400000000) AS late_rows,
       ((20000 * count(*) FILTER (WHERE delay_us > 30 * 86400000000)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT))::DOUBLE / 100 AS late_pct,
       floor(max(delay_us) / 86400000000)::INTEGER AS max_delay_days
FROM (
    SELECT strftime(due_date, '%Y-%m') AS year_month,
           epoch_us(loaded_at) - epoch_us((date_trunc('month', due_date) + INTERVAL 1 MONTH)::TIMESTAMP) AS delay_us
    FROM loan_months
)
GROUP BY year_month
