"""Data cleansing for invalid values, misspellings, incorrect coordinates and duplicate reports."""
