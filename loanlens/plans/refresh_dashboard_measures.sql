-- The dashboard's fifteen measures on three pages, over the staged book.
WITH a AS (
    SELECT count(*)::HUGEINT AS loans, count(DISTINCT customer_id) AS customers,
           count(*) FILTER (WHERE dpd > 0)::HUGEINT AS delinquent, count(*) FILTER (WHERE dpd >= 91)::HUGEINT AS npa,
           count(*) FILTER (WHERE amount_paid > 0)::HUGEINT AS collected_loans,
           coalesce(sum(round(loan_amount * 100)::HUGEINT), 0) AS exposure,
           coalesce(sum(round(loan_amount * 100)::HUGEINT) FILTER (WHERE dpd > 0), 0) AS at_risk,
           coalesce(sum(round(loan_amount * 100)::HUGEINT) FILTER (WHERE dpd >= 91), 0) AS npa_value,
           coalesce(sum(round(loan_amount * 100)::HUGEINT) FILTER (WHERE dpd BETWEEN 61 AND 90), 0) AS sma2,
           coalesce(sum(round(amount_paid * 100)::HUGEINT), 0) AS paid, coalesce(sum(round(emi_amount * 100)::HUGEINT), 0) AS emi,
           coalesce(sum(dpd::HUGEINT) FILTER (WHERE dpd > 0), 0) AS overdue
    FROM staged_book
)
SELECT page, measure_order, measure, value FROM (
    SELECT 'Portfolio Overview' AS page, 1 AS measure_order, 'total_loans' AS measure, loans::DOUBLE AS value FROM a
    UNION ALL SELECT 'Portfolio Overview', 2, 'customers', customers::DOUBLE FROM a
    UNION ALL SELECT 'Portfolio Overview', 3, 'portfolio_value', exposure::DOUBLE / 100 FROM a
    UNION ALL SELECT 'Portfolio Overview', 4, 'npa_value', npa_value::DOUBLE / 100 FROM a
    UNION ALL SELECT 'Portfolio Overview', 5, 'npa_rate_pct',
        CASE WHEN loans = 0 THEN NULL ELSE ((20000 * npa + loans) // (2 * loans))::DOUBLE / 100 END FROM a
    UNION ALL SELECT 'Delinquency and Risk', 6, 'delinquent_loans', delinquent::DOUBLE FROM a
    UNION ALL SELECT 'Delinquency and Risk', 7, 'delinquency_rate_pct',
        CASE WHEN loans = 0 THEN NULL ELSE ((20000 * delinquent + loans) // (2 * loans))::DOUBLE / 100 END FROM a
    UNION ALL SELECT 'Delinquency and Risk', 8, 'par_pct',
        CASE WHEN exposure = 0 THEN NULL ELSE ((20000 * at_risk + exposure) // (2 * exposure))::DOUBLE / 100 END FROM a
    UNION ALL SELECT 'Delinquency and Risk', 9, 'sma2_exposure', sma2::DOUBLE / 100 FROM a
    UNION ALL SELECT 'Delinquency and Risk', 10, 'avg_dpd_delinquent',
        CASE WHEN delinquent = 0 THEN NULL ELSE ((20 * overdue + delinquent) // (2 * delinquent))::DOUBLE / 10 END FROM a
    UNION ALL SELECT 'Collections', 11, 'total_emi_due', emi::DOUBLE / 100 FROM a
    UNION ALL SELECT 'Collections', 12, 'total_collected', paid::DOUBLE / 100 FROM a
    UNION ALL SELECT 'Collections', 13, 'collection_rate_pct',
        CASE WHEN emi = 0 THEN NULL ELSE (sign(paid) * sign(emi) * ((20000 * abs(paid) + abs(emi)) // (2 * abs(emi))))::DOUBLE / 100 END FROM a
    UNION ALL SELECT 'Collections', 14, 'recovery_rate_pct',
        CASE WHEN at_risk = 0 THEN NULL ELSE (sign(paid) * ((20000 * abs(paid) + at_risk) // (2 * at_risk)))::DOUBLE / 100 END FROM a
    UNION ALL SELECT 'Collections', 15, 'collection_efficiency_pct',
        CASE WHEN loans = 0 THEN NULL ELSE ((20000 * collected_loans + loans) // (2 * loans))::DOUBLE / 100 END FROM a
)
