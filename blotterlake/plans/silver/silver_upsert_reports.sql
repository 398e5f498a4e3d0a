-- uses: typed_rows
SELECT delivery, row_id, nome_delegacia, ano, num_bo, data_comunicacao_bo, cidade, bairro, logradouro,
       latitude, longitude, rubrica, natureza_apurada,
       CASE WHEN delivery = 1 THEN 'kept' WHEN min(delivery) OVER report = 1 THEN 'updated'
           ELSE 'inserted' END AS action
FROM typed_rows
WHERE num_bo IS NOT NULL
WINDOW report AS (PARTITION BY nome_delegacia, ano, num_bo)
QUALIFY delivery = max(delivery) OVER report
