"""The monthly job that orchestrates the bronze, indicator and silver stages."""
