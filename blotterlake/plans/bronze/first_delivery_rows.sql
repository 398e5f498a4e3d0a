-- What bronze holds once the first download is ingested. A file is loaded unless its year is closed and
-- an earlier loaded file has a row of that year; loading it deletes the earlier files' rows of its year.
-- uses: bronze_rows
WITH RECURSIVE files AS (
    SELECT file_year, list(DISTINCT ano) AS years FROM bronze_rows WHERE delivery = 1 GROUP BY file_year
), loads(file_year, loaded, held) AS (
    SELECT 2021, false, []::VARCHAR[]
    UNION ALL
    SELECT files.file_year, files.file_year = 2025 OR NOT list_contains(held, files.file_year::VARCHAR) AS due,
           if(due, held || years, held)
    FROM loads JOIN files ON files.file_year = loads.file_year + 1
    WHERE files.file_year <= 2025
)
SELECT *
FROM bronze_rows AS b
WHERE delivery = 1
  AND file_year IN (SELECT file_year FROM loads WHERE loaded)
  AND NOT EXISTS (FROM loads AS l WHERE loaded AND l.file_year > b.file_year AND l.file_year::VARCHAR = b.ano)
