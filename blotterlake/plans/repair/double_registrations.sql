-- uses: folded_rows
WITH pairs AS (
    SELECT a.row_id, b.row_id AS other, abs(datediff('second', a.hora_ocorrencia_bo, b.hora_ocorrencia_bo)) AS apart
    FROM folded_rows AS a JOIN folded_rows AS b USING (city, street, numero_logradouro, heading)
    WHERE numero_logradouro > 0 AND a.station <> b.station
)
SELECT row_id, count(*) AS match_count, first(other ORDER BY apart, other) AS nearest_row_id,
       min(apart)::INT AS seconds_apart
FROM pairs
WHERE apart <= 3600
GROUP BY row_id
