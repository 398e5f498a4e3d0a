-- uses: silver_rows, dated_points
SELECT row_id, s.cidade, data_comunicacao_bo, data AS observed_on, fetched_at, valor AS precos_mensal
FROM silver_rows AS s
LEFT JOIN (FROM dated_points WHERE is_valid AND serie = 'Precos_Mensal') AS p
       ON p.cidade = s.cidade AND fetched_at < data_comunicacao_bo
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY data DESC, fetched_at DESC, point_id DESC) = 1
