"""Readers for landed tables and raw delivery files."""
