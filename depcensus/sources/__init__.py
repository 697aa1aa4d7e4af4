"""Readers for tables, landing folders, document files and the activity archive."""
