"""Data sources and sinks: input tables, JSON files and result tables."""
