-- Stock of non-performing loans before and after each month, and the loans that entered and left it.
WITH states AS (
    SELECT loan_id, year_month, loan_status,
           dpd >= 91 AND coalesce(loan_status NOT IN ('Closed', 'Written-Off'), true) AS inside,
           coalesce(first_value(loan_amount IGNORE NULLS) OVER (PARTITION BY loan_id ORDER BY year_month
                    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0)::DECIMAL(18,2) AS amount
    FROM staged_history
), moves AS (
    SELECT *, coalesce(lag(inside) OVER months, false) AS was,
           coalesce(bool_or(inside) OVER (PARTITION BY loan_id ORDER BY year_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ever
    FROM states WINDOW months AS (PARTITION BY loan_id ORDER BY year_month)
), flows AS (
    SELECT year_month, amount,
           CASE WHEN inside AND NOT ever THEN 'new' WHEN inside AND NOT was THEN 'returned'
                WHEN was AND NOT inside THEN CASE loan_status WHEN 'Written-Off' THEN 'written_off' WHEN 'Closed' THEN 'closed' ELSE 'upgraded' END END AS line
    FROM moves
), signed AS (
    SELECT year_month, amount, line, CASE WHEN line IN ('new', 'returned') THEN 1 ELSE -1 END AS sign FROM flows WHERE line IS NOT NULL
), months AS (SELECT DISTINCT year_month FROM staged_history)
SELECT m.year_month, 'opening' AS line, coalesce(sum(sign), 0)::BIGINT AS loans, coalesce(sum(sign * amount), 0)::DOUBLE AS exposure
FROM months m LEFT JOIN signed s ON s.year_month < m.year_month GROUP BY ALL
UNION ALL
SELECT m.year_month, 'closing', coalesce(sum(sign), 0)::BIGINT, coalesce(sum(sign * amount), 0)::DOUBLE
FROM months m LEFT JOIN signed s ON s.year_month <= m.year_month GROUP BY ALL
UNION ALL
SELECT m.year_month, l.line, count(s.line)::BIGINT, coalesce(sum(amount), 0)::DOUBLE
FROM months m CROSS JOIN (VALUES ('new'), ('returned'), ('upgraded'), ('closed'), ('written_off')) l(line)
LEFT JOIN signed s ON s.year_month = m.year_month AND s.line = l.line GROUP BY ALL
