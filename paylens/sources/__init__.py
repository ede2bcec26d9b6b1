"""Readers and writers for input tables, CSV directories, persisted tables and model releases."""
