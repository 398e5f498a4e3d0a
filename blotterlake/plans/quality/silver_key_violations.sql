-- uses: silver_rows
SELECT num_bo, count(*) AS row_count, count(DISTINCT report) AS reports, min(row_id) AS first_row_id
FROM silver_rows
GROUP BY num_bo
HAVING count(*) > 1
