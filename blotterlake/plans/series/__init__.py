"""Per-city economic time series, fetched as individual data points and frequently revised."""
