"""Readers for the raw retail tables and the catalogue CSV exports."""
