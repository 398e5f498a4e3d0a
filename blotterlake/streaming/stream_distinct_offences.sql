-- With one batch per download, an offence's first row is that of the earlier download with the least id.
-- uses: typed_rows
SELECT nome_delegacia, ano, num_bo, rubrica, delivery, row_id, cidade, data_comunicacao_bo
FROM typed_rows
WHERE num_bo IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY nome_delegacia, ano, num_bo, rubrica ORDER BY delivery, row_id) = 1
