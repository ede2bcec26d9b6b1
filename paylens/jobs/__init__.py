"""Batch jobs that read input data and write to an output folder. Each is safe to rerun."""
