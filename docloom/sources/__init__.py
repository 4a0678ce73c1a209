"""Readers and writers for input tables, JSON files, stored tables and the catalog."""
