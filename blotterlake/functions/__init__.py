"""Helpers for column values and names. Value helpers are column expressions that run in the JVM."""
