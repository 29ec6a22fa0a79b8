"""Operators that turn a raw text corpus into training data, and the jobs that run them."""
