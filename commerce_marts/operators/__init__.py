"""Reusable DataFrame operators: table helpers, checks, sketches and baskets."""
