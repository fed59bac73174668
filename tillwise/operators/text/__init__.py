"""Subword tokenizers and term vectors for catalogue text."""
