"""Operators that prepare crawled text and vectors as training data."""
