-- One row per cell of every well-formed line of the archive, with its header cell.
WITH split AS (
    SELECT line_id, file_name, file_year, header_cells,
           regexp_extract_all(line_text || ';', '("(?:[^"]|"")*"|[^;"]*);', 1) AS cells
    FROM archive_lines JOIN archive_files USING (file_name)
    WHERE regexp_full_match(line_text || ';', '(("([^"]|"")*"|[^;"]*);)+')
), listed AS (
    SELECT line_id, file_name, file_year, generate_subscripts(cells, 1) AS ordinal,
           unnest(header_cells) AS header, unnest(cells) AS cell
    FROM split
    WHERE len(cells) = len(header_cells)
)
SELECT * REPLACE (nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '') AS cell)
FROM listed
