"""Data sources: CSV feeds, raw text files, notifications and raw tables."""
