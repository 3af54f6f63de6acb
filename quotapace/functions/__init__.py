"""Column expressions: key cleaning, dates and cycles, numbers, metrics, display text."""
