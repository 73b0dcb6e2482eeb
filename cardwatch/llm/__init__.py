"""Preparing text, page and vector tables as training data for language models."""
