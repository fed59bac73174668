"""Naive reference implementations, written without Spark, used to verify the jobs."""
