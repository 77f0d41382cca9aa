"""Readers for input tables and CSV files, and writers for job output."""
