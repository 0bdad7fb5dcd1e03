-- The staged loan-by-month history as written by the publishing job.
SELECT * FROM staged_history
