"""Bronze layer: raw yearly files with all columns as strings, overwritten one year at a time."""
