"""Reusable data-quality, deduplication and cleaning operators."""
