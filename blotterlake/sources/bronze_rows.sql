-- The rows of both downloads with their delivery number and year.
SELECT * EXCLUDE (ano_bo), coalesce(ano_bo, file_year::VARCHAR) AS ano
FROM (
    SELECT 1 AS delivery, * FROM occurrences
    UNION ALL BY NAME
    SELECT 2 AS delivery, * FROM occurrences_reissue
)
