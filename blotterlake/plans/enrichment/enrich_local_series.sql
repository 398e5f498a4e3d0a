-- uses: silver_rows, series_daily_fill
SELECT row_id, s.cidade, data_comunicacao_bo,
       max(valor) FILTER (WHERE serie = 'Taxa_Credito_Diaria') AS taxa_credito_diaria,
       max(valor) FILTER (WHERE serie = 'Precos_Mensal') AS precos_mensal,
       max(valor) FILTER (WHERE serie = 'Producao_Trimestral') AS producao_trimestral,
       max(valor) FILTER (WHERE serie = 'Renda_Anual') AS renda_anual
FROM silver_rows AS s LEFT JOIN series_daily_fill AS f ON f.cidade = s.cidade AND f.data = data_comunicacao_bo
GROUP BY ALL
