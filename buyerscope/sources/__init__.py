"""Data I/O: schema definitions, CSV exports and persisted tables."""
