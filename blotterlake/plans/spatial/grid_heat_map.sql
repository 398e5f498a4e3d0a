-- uses: silver_rows
WITH headings AS (
    SELECT year(data_comunicacao_bo)::INT AS report_year, floor(latitude * 200)::INT AS cell_y,
           floor(longitude * 200)::INT AS cell_x, heading, count(*) AS n
    FROM silver_rows
    WHERE located AND data_comunicacao_bo IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT report_year, cell_y, cell_x, sum(n)::BIGINT AS row_count,
           first(heading ORDER BY n DESC, heading) FILTER (WHERE heading IS NOT NULL) AS top_rubrica
    FROM headings
    GROUP BY report_year, cell_y, cell_x
)
SELECT c.*, sum(n.row_count)::BIGINT AS block_count
FROM cells AS c
JOIN cells AS n ON n.report_year = c.report_year AND abs(n.cell_y - c.cell_y) <= 1 AND abs(n.cell_x - c.cell_x) <= 1
GROUP BY ALL
