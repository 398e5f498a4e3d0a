"""Data sources and sinks: landed inputs, catalog tables and shared scratch space."""
