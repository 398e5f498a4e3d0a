-- uses: silver_rows
SELECT nome_delegacia, ano, num_bo, count(*) OVER whole AS row_count,
       list_sort(list_distinct(list(heading) OVER whole)) AS offences, row_id AS lead_row_id,
       data_comunicacao_bo, data_ocorrencia_bo, cidade, bairro, latitude, longitude
FROM silver_rows
WINDOW whole AS (PARTITION BY report)
QUALIFY row_number() OVER (PARTITION BY report ORDER BY data_comunicacao_bo NULLS LAST, row_id) = 1
