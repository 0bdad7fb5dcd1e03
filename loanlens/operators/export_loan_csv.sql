-- The staged book's 21 source columns, as the CSV round trip must return them.
SELECT * EXCLUDE (extract_ts) FROM staged_book
