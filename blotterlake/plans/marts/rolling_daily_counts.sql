-- uses: silver_rows
SELECT cidade, data_ocorrencia_bo + age::INT AS event_day, count(*) FILTER (WHERE age = 0) AS row_count,
       count(*) FILTER (WHERE age < 7) AS last_7, count(*) AS last_28
FROM (SELECT cidade, data_ocorrencia_bo, unnest(range(28)) AS age FROM silver_rows WHERE data_ocorrencia_bo IS NOT NULL)
GROUP BY ALL
