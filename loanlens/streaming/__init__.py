"""Structured Streaming jobs over monthly snapshot files as they arrive.

Each job reads a folder of snapshot Parquet files as a stream, reduces every
micro-batch and writes it to a partition of its own. A replay replaces it, so a
stop at any point followed by a restart from the checkpoint neither loses nor
repeats a row.
"""
