"""End-to-end batch jobs that chain operators and write outputs and models to directories."""
