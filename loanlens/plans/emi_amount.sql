-- Each staged loan's annuity instalment recomputed from principal, rate and tenure.
SELECT loan_id,
       CASE WHEN interest_rate IS NULL OR tenure_months IS NULL OR tenure_months <= 0 THEN NULL
            WHEN interest_rate / 1200 > 0
            THEN round(loan_amount * (interest_rate / 1200) * pow(1 + interest_rate / 1200, tenure_months)
                       / (pow(1 + interest_rate / 1200, tenure_months) - 1), 2)
            ELSE round(loan_amount / tenure_months, 2) END AS emi_computed
FROM staged_book
