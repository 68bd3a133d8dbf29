"""Column expressions: dates, rates, ordered lists and CSV text."""
