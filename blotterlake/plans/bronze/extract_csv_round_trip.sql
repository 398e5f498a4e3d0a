SELECT * FROM occurrences
