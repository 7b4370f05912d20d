"""Column expressions and small executor-side numeric and text helpers."""
