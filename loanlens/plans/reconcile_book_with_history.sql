-- Loans missing from the staged book or history, and terms that differ from the loan's latest month.
WITH latest AS (
    SELECT * FROM staged_history QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY year_month DESC) = 1
), terms AS (
    SELECT loan_id, 'book' AS side, customer_id, product_type, branch_id, disbursement_date, loan_amount, emi_amount FROM staged_book
    UNION ALL
    SELECT loan_id, 'history', customer_id, product_type, branch_id, disbursement_date, loan_amount, emi_amount FROM latest
), spelled AS (
    SELECT loan_id, side, unnest([
        {'term': 'customer_id', 'v': customer_id}, {'term': 'product_type', 'v': product_type}, {'term': 'branch_id', 'v': branch_id},
        {'term': 'disbursement_date', 'v': disbursement_date::VARCHAR},
        {'term': 'loan_amount', 'v': CASE WHEN NOT isnan(loan_amount) THEN loan_amount::DECIMAL(18,2)::VARCHAR END},
        {'term': 'emi_amount', 'v': CASE WHEN NOT isnan(emi_amount) THEN emi_amount::DECIMAL(18,2)::VARCHAR END}]) AS t
    FROM terms
)
SELECT b.loan_id, b.t.term AS difference, b.t.v AS book_value, h.t.v AS history_value
FROM spelled b JOIN spelled h ON b.loan_id = h.loan_id AND b.t.term = h.t.term AND b.side = 'book' AND h.side = 'history'
WHERE b.t.v IS DISTINCT FROM h.t.v
UNION ALL
SELECT loan_id, CASE any_value(side) WHEN 'book' THEN 'missing_in_history' ELSE 'missing_in_book' END, NULL, NULL
FROM terms GROUP BY loan_id HAVING count(*) = 1
