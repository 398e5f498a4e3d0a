"""Data quality audits for the source data and the layers derived from it."""
