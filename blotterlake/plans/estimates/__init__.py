"""Approximate analytics using sketches and samples."""
