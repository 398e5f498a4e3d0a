-- uses: silver_rows
SELECT cidade, data_ocorrencia_bo AS event_day, count(*) AS row_count,
       count(*) FILTER (WHERE data_comunicacao_bo - data_ocorrencia_bo > 30) AS late_rows
FROM silver_rows
WHERE data_ocorrencia_bo IS NOT NULL
GROUP BY ALL
