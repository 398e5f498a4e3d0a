-- uses: silver_rows, indicators_by_day
SELECT date_trunc('month', data_comunicacao_bo)::DATE AS report_month, cidade, rubrica,
       count(*) AS row_count, count(DISTINCT report) AS reports,
       TRY_CAST(ipca_mensal AS DECIMAL(18, 10)) AS ipca_mensal,
       TRY_CAST(selic_meta_anual AS DECIMAL(18, 10)) AS selic_meta_anual
FROM silver_rows LEFT JOIN indicators_by_day ON data = date_trunc('month', data_comunicacao_bo)
GROUP BY ALL
