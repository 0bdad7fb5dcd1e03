-- Size, value, NPA count, mean DPD and bucket counts of the staged book.
SELECT loans AS total_loans, coalesce(cents, 0)::DOUBLE / 100 AS portfolio_value, npa AS npa_count,
       CASE WHEN loans = 0 THEN NULL ELSE (sign(dpd_sum) * ((20 * abs(dpd_sum) + loans) // (2 * loans)))::DOUBLE / 10 END AS avg_dpd,
       CASE WHEN overdue_n = 0 THEN NULL ELSE ((20 * overdue + overdue_n) // (2 * overdue_n))::DOUBLE / 10 END AS avg_dpd_overdue,
       current_count, sma0_count, sma1_count, sma2_count
FROM (
    SELECT count(*)::HUGEINT AS loans, sum(round(loan_amount * 100)::HUGEINT) AS cents,
           count(*) FILTER (WHERE dpd >= 91) AS npa, coalesce(sum(dpd::HUGEINT), 0) AS dpd_sum,
           coalesce(sum(dpd::HUGEINT) FILTER (WHERE dpd > 0), 0) AS overdue, count(*) FILTER (WHERE dpd > 0)::HUGEINT AS overdue_n,
           count(*) FILTER (WHERE dpd = 0) AS current_count, count(*) FILTER (WHERE dpd BETWEEN 1 AND 30) AS sma0_count,
           count(*) FILTER (WHERE dpd BETWEEN 31 AND 60) AS sma1_count, count(*) FILTER (WHERE dpd BETWEEN 61 AND 90) AS sma2_count
    FROM staged_book
)
