"""Reports over the staged book and the loan-by-month history.

Each function takes DataFrames and returns a DataFrame; aggregation happens
before any global window, so windows only ever see aggregated rows whose
number is bounded by months, buckets, branches or staff, never by loans.
"""
