"""Readers for tables, uploaded files and storage notifications."""
