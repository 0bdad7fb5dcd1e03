"""Readers and writers for the loan tables, each with an explicit schema."""
