-- Every instalment of every loan, one step of the recursion per instalment, in whole cents.
WITH RECURSIVE loans AS (
    SELECT loan_id, due_date, tenure_months AS n, (loan_amount::DECIMAL(18,2) * 100)::HUGEINT AS amount,
           (greatest(interest_rate, 0)::VARCHAR::DECIMAL(18,15) * 1000000000000000::HUGEINT)::HUGEINT AS rate,
           (round(CASE WHEN interest_rate > 0
                       THEN loan_amount * (interest_rate / 1200) * pow(1 + interest_rate / 1200, tenure_months)
                            / (pow(1 + interest_rate / 1200, tenure_months) - 1)
                       ELSE loan_amount / tenure_months END, 2)::DECIMAL(18,2) * 100)::HUGEINT AS emi
    FROM staged_book WHERE interest_rate IS NOT NULL AND tenure_months > 0
), steps AS (
    SELECT loan_id, 1 AS k, amount AS opening FROM loans
    UNION ALL
    SELECT s.loan_id, k + 1, opening + (opening * rate + 600000000000000000) // 1200000000000000000 - emi
    FROM steps s JOIN loans USING (loan_id) WHERE k < n
), paid AS (
    SELECT *, (opening * rate + 600000000000000000) // 1200000000000000000 AS interest FROM steps JOIN loans USING (loan_id)
), due AS (
    SELECT *, CASE WHEN k = n THEN opening + interest ELSE emi END AS instalment FROM paid
)
SELECT loan_id, k AS instalment_no, strftime(date_trunc('month', due_date) + to_months(k - 1), '%Y-%m') AS due_month,
       opening / 100 AS opening_balance, interest / 100 AS interest, instalment / 100 AS instalment,
       (instalment - interest) / 100 AS principal, (opening - instalment + interest) / 100 AS closing_balance
FROM due
