"""Operators that prepare documents and vectors as training data for language models."""
