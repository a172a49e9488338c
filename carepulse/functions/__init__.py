"""Column expressions shared by every job: measures, bands, parsing, size-checked broadcast."""
