"""Column expressions: text cleaning, tokenizing, field parsing and formatting."""
