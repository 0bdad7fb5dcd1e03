-- Staged loans whose keyed EMI differs from the annuity instalment by more than 0.01.
SELECT loan_id, emi_amount, emi_computed, emi_amount - emi_computed AS difference FROM (
    SELECT loan_id, emi_amount,
           CASE WHEN interest_rate IS NULL OR tenure_months IS NULL OR tenure_months <= 0 THEN NULL
                WHEN interest_rate / 1200 > 0
                THEN round(loan_amount * (interest_rate / 1200) * pow(1 + interest_rate / 1200, tenure_months)
                           / (pow(1 + interest_rate / 1200, tenure_months) - 1), 2)
                ELSE round(loan_amount / tenure_months, 2) END AS emi_computed
    FROM staged_book
)
WHERE emi_computed IS NOT NULL AND abs(emi_amount - emi_computed) > 0.01
