-- uses: typed_rows
WITH compared AS (
    SELECT * EXCLUDE (row_id, descr_tipolocal, descr_subtipolocal, data_hora_registro)
    FROM typed_rows
    WHERE file_year = 2025 AND num_bo IS NOT NULL
), contents AS (
    SELECT * EXCLUDE (delivery), count(*) FILTER (WHERE delivery = 1) AS was,
           count(*) FILTER (WHERE delivery = 2) AS now
    FROM compared
    GROUP BY ALL
)
SELECT nome_delegacia, ano, num_bo,
       CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'withdrawn' ELSE 'amended' END AS change,
       sum(was)::BIGINT AS old_rows, sum(now)::BIGINT AS new_rows
FROM contents
GROUP BY nome_delegacia, ano, num_bo
HAVING bool_or(was <> now)
