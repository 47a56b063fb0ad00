"""Sinks that support partial overwrites and tolerate interrupted runs."""
