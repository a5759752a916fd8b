"""Batch jobs. Each takes its input and output directories and can run independently."""
