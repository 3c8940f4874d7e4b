"""Operators for preparing language-model training data: scoring, tokenizing, deduplication,
search, mixing, formatting and archiving. Nothing else in the library imports this package."""
