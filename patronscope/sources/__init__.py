"""Readers and writers for input tables, CSV and JSON files, persisted state, models and exports."""
