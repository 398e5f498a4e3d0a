"""As-of joins of occurrences with national and local series."""
