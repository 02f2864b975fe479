"""Readers and writers for fleet tables, landed files, stored results and databases."""
