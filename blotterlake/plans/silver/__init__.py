"""Silver layer: typed and cleaned occurrences, enriched with indicators by report date."""
