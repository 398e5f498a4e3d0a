-- The archive's bronze table, loaded from 2015 on by the same year rules as the yearly files.
-- uses: archive_cells
WITH RECURSIVE lines AS (
    SELECT line_id, file_year, count(cell)::INT AS filled_cells,
           map(list(coalesce(upper(header), ordinal::VARCHAR)), list(cell)) AS cells
    FROM archive_cells
    GROUP BY line_id, file_year
), dated AS (
    SELECT *, if(map_contains(cells, 'ANO_BO'), cells['ANO_BO'], file_year::VARCHAR) AS ano FROM lines
), files AS (
    SELECT file_year, list(DISTINCT ano) AS years
    FROM archive_files LEFT JOIN dated USING (file_year)
    GROUP BY file_year
), loads(file_year, loaded, held) AS (
    SELECT 2014, false, []::VARCHAR[]
    UNION ALL
    SELECT files.file_year, files.file_year = 2025 OR NOT list_contains(held, files.file_year::VARCHAR) AS due,
           if(due, held || years, held)
    FROM loads JOIN files ON files.file_year = loads.file_year + 1
    WHERE files.file_year <= 2025
)
SELECT *
FROM dated AS d
WHERE file_year IN (SELECT file_year FROM loads WHERE loaded)
  AND NOT EXISTS (FROM loads AS l WHERE loaded AND l.file_year > d.file_year AND l.file_year::VARCHAR = d.ano)
