"""Readers for the landing tables and for raw CSV export text."""
