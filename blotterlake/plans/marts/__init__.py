"""Analytics tables: totals, rankings and trends of offences."""
