"""Column expression helpers. Each maps columns to a column without triggering a shuffle."""
