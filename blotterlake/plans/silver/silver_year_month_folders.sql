-- uses: silver_rows
SELECT nullif(ano, '') AS ano, mes_estatistica AS mes, count(*) AS row_count, count(DISTINCT cidade) AS cities,
       min(data_comunicacao_bo) AS first_reported, max(data_comunicacao_bo) AS last_reported
FROM silver_rows
GROUP BY ALL
