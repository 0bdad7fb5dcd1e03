-- The eight headline KPIs over the whole staged book.
SELECT CASE WHEN cents = 0 THEN NULL ELSE ((20000 * risk + cents) // (2 * cents))::DOUBLE / 100 END AS par_pct,
       ((20000 * npa + loans) // (2 * loans))::DOUBLE / 100 AS npa_rate_pct,
       npa_cents::DOUBLE / 100 AS npa_value,
       CASE WHEN emi = 0 THEN NULL ELSE (sign(paid) * sign(emi) * ((20000 * abs(paid) + abs(emi)) // (2 * abs(emi))))::DOUBLE / 100 END AS collection_rate_pct,
       CASE WHEN risk = 0 THEN NULL ELSE (sign(paid) * ((20000 * abs(paid) + risk) // (2 * risk)))::DOUBLE / 100 END AS recovery_rate_pct,
       ((20000 * delinquent + loans) // (2 * loans))::DOUBLE / 100 AS delinquency_rate_pct,
       sma2_cents::DOUBLE / 100 AS sma2_exposure,
       CASE WHEN delinquent = 0 THEN NULL ELSE ((20 * overdue + delinquent) // (2 * delinquent))::DOUBLE / 10 END AS avg_dpd
FROM (SELECT count(*)::HUGEINT AS loans, count(*) FILTER (WHERE dpd > 0)::HUGEINT AS delinquent, count(*) FILTER (WHERE dpd >= 91)::HUGEINT AS npa,
           coalesce(sum(round(loan_amount * 100)::HUGEINT), 0) AS cents,
           coalesce(sum(round(loan_amount * 100)::HUGEINT) FILTER (WHERE dpd > 0), 0) AS risk,
           coalesce(sum(round(loan_amount * 100)::HUGEINT) FILTER (WHERE dpd >= 91), 0) AS npa_cents,
           coalesce(sum(round(loan_amount * 100)::HUGEINT) FILTER (WHERE dpd BETWEEN 61 AND 90), 0) AS sma2_cents,
           coalesce(sum(round(amount_paid * 100)::HUGEINT), 0) AS paid, coalesce(sum(round(emi_amount * 100)::HUGEINT), 0) AS emi,
           coalesce(sum(dpd::HUGEINT) FILTER (WHERE dpd > 0), 0) AS overdue FROM staged_book)
