-- uses: silver_rows
WITH lags AS (
    SELECT rubrica, date_trunc('month', data_ocorrencia_bo)::DATE AS event_month,
           datediff('month', data_ocorrencia_bo, data_comunicacao_bo)::INT AS lag_months, count(*) AS row_count
    FROM silver_rows
    WHERE data_comunicacao_bo >= data_ocorrencia_bo
    GROUP BY ALL
)
SELECT *, (sum(row_count) OVER so_far)::BIGINT AS known_count,
       sum(row_count) OVER so_far / sum(row_count) OVER (PARTITION BY rubrica, event_month) AS known_share
FROM lags
WINDOW so_far AS (PARTITION BY rubrica, event_month ORDER BY lag_months)
