"""Readers and writers for input tables, downloaded files, JSON reports and saved results."""
