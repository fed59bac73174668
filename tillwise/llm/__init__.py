"""Operators that prepare text corpora and web crawls for training language models."""
