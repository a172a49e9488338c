"""Readers: the typed star, stored delivered lines, and delivered CSV files."""
