-- uses: bronze_rows
WITH files AS (
    SELECT file_year, count(*) AS file_rows, count(*) FILTER (WHERE ano_bo <> file_year::VARCHAR) AS foreign_rows
    FROM occurrences
    GROUP BY file_year
), sized AS (
    SELECT *, (SELECT count(*) FROM bronze_rows WHERE delivery = 2 AND ano = f.file_year::VARCHAR) AS bronze_rows
    FROM files AS f
)
SELECT *, CASE
    WHEN file_year < 2022 THEN 'before_start'
    WHEN (SELECT count(*) FROM files WHERE file_year BETWEEN 2022 AND s.file_year) < file_year - 2021 THEN 'after_gap'
    WHEN file_year > 2025 THEN 'future'
    WHEN s.bronze_rows = 0 THEN 'load'
    WHEN file_year = 2025 THEN 'reload'
    ELSE 'skip'
END AS action
FROM sized AS s
