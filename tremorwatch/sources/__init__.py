"""Data sources and sinks: captures, the JSON archive, tables, feeds and databases."""
