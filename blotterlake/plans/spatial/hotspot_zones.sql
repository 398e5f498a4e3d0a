-- uses: silver_rows
WITH RECURSIVE hot AS (
    SELECT floor(latitude * 200)::INT AS cell_y, floor(longitude * 200)::INT AS cell_x, count(*) AS row_count
    FROM silver_rows
    WHERE located
    GROUP BY cell_y, cell_x
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()
), touching AS (
    SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS other
    FROM hot AS a JOIN hot AS b ON abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
), reachable(cell, other) AS (
    FROM touching
    UNION
    SELECT r.cell, t.other FROM reachable AS r JOIN touching AS t ON t.cell = r.other
)
SELECT hot.*, corner[1] AS zone_y, corner[2] AS zone_x, count(*) OVER (PARTITION BY corner) AS zone_cells,
       (sum(row_count) OVER (PARTITION BY corner))::BIGINT AS zone_rows
FROM hot JOIN (SELECT cell, min(other) AS corner FROM reachable GROUP BY cell) ON cell = [cell_y, cell_x]
