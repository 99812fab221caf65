"""Reusable relational operators: ranking, aggregation, graph and model building blocks."""
