"""Readers and writers for the page archive, stored tables and published files."""
