-- The staged book as written by the ingest job.
SELECT * FROM staged_book
