"""Shared test utilities: synthetic data builders, reference implementations and comparison helpers."""
