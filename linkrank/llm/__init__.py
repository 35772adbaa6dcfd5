"""Operators for preparing training text: cleaning, deduplication, encoding and packaging."""
