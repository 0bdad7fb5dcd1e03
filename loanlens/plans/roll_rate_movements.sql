-- One row per transition with the later month's amount and DPD.
SELECT loan_id, year_month, loan_amount, dpd, prior_bucket, current_bucket, movement_type FROM transitions
