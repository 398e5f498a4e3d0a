"""Spatial analysis of offences: outliers, hotspots and near repeats."""
