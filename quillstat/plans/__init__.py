"""The analyses, each a function from raw line tables to a result DataFrame."""
