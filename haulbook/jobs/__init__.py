"""Batch jobs. Each takes input and output locations, is safe to rerun if interrupted, and returns its output."""
