-- Delinquency by product, disbursement vintage and months on book.
SELECT product_type, vintage, months_on_book, count(*) AS loan_months, count(*) FILTER (WHERE dpd > 30) AS dpd30_plus,
       count(*) FILTER (WHERE dpd >= 91) AS dpd90_plus,
       ((20000 * count(*) FILTER (WHERE dpd > 30)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT))::DOUBLE / 100 AS dpd30_rate_pct,
       ((20000 * count(*) FILTER (WHERE dpd >= 91)::HUGEINT + count(*)) // (2 * count(*)::HUGEINT))::DOUBLE / 100 AS dpd90_rate_pct
FROM (
    SELECT *, strftime(disbursement_date, '%Y-%m') AS vintage,
           ((year(due_date) - year(disbursement_date)) * 12 + month(due_date) - month(disbursement_date))::INTEGER AS months_on_book
    FROM staged_history
)
GROUP BY product_type, vintage, months_on_book
