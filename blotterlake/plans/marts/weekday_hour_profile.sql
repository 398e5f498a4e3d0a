-- uses: silver_rows
WITH slots AS (
    SELECT rubrica, isodow(hora_ocorrencia_bo)::INT AS weekday, hour(hora_ocorrencia_bo)::INT AS hour_of_day,
           count(*) AS row_count
    FROM silver_rows
    GROUP BY ALL
)
SELECT *, if(weekday IS NULL, NULL, row_count / sum(row_count) OVER (PARTITION BY rubrica, weekday IS NULL)) AS share
FROM slots
