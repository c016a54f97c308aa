"""Operators that prepare text, pages and conversations for model training."""
