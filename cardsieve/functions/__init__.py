"""Column expressions for text, timestamps, monetary amounts, rates and CSV records."""
