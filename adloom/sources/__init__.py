"""Readers that load topics, files and stored tables using the schemas in `adloom.tables`."""
