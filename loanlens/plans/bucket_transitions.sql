-- Each staged loan-month with its previous observed month and the bucket movement.
SELECT loan_id, year_month, prior_year_month, prior_bucket, current_bucket, movement_type FROM transitions
