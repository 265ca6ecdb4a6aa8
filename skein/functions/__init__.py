"""Column expressions for delimited text, numbers, dates and words."""
