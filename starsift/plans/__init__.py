"""Batch jobs that compose operators and write outputs. All are safe to rerun if interrupted."""
