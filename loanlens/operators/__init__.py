"""Table-level operators: staging, history, transitions, the star schema,
quality checks, merges and synthetic books."""
