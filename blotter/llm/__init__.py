"""Preparation of text, pages and vectors as training data for language models."""
