"""Nearest-neighbour and threshold searches over sparse and dense vectors."""
