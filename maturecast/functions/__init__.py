"""Column expressions: safe casts, dates, names and derived metrics."""
