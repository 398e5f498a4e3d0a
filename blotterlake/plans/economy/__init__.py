"""Statistics that relate offences to economic indicators."""
