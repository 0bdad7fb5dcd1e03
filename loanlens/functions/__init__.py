"""Column expressions shared by every job: exact ratios, the DPD ladder,
canonical labels, period keys and instalment arithmetic."""
