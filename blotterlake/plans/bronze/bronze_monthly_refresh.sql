-- uses: bronze_rows, first_delivery_rows
WITH RECURSIVE files AS (
    SELECT file_year, list(DISTINCT ano) FILTER (WHERE delivery = 2) AS years FROM bronze_rows GROUP BY file_year
), loads(file_year, loaded, held) AS (
    SELECT 2021, false, coalesce(list(DISTINCT ano), []) FROM first_delivery_rows
    UNION ALL
    SELECT files.file_year,
           years IS NOT NULL AND (files.file_year = 2025 OR NOT list_contains(held, files.file_year::VARCHAR)) AS due,
           if(due, held || years, held)
    FROM loads JOIN files ON files.file_year = loads.file_year + 1
    WHERE files.file_year <= 2025
), arrived AS (
    FROM first_delivery_rows
    UNION ALL
    FROM bronze_rows WHERE delivery = 2 AND file_year IN (SELECT file_year FROM loads WHERE loaded)
)
SELECT *
FROM arrived AS b
WHERE NOT EXISTS (
    FROM loads AS l WHERE loaded AND (b.delivery = 1 OR l.file_year > b.file_year) AND l.file_year::VARCHAR = b.ano
)
