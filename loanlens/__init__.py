"""Loan-portfolio analytics on Spark.

Validates raw loan extracts, stages a clean loan book and a loan-by-month
history, loads a star schema, and reports days-past-due buckets, delinquency
trends, roll rates, branch and agent collection performance, early warning of
non-performing loans and headline KPIs. Every job is a DataFrame plan that
Spark distributes; see README.md for the catalogue.
"""

__version__ = "0.1.0"
