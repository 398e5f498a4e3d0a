"""National economic series, from fetched JSON to date-keyed lookup tables."""
