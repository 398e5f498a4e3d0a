-- uses: bronze_rows
SELECT 'occurrences' AS origin, * EXCLUDE (delivery, descr_subtipolocal, data_hora_registro)
FROM bronze_rows
WHERE delivery = 1 AND ano <> '2021'
UNION ALL BY NAME
SELECT 'sheet_2021' AS origin, row_id, 2021 AS file_year, '2021' AS ano,
       coalesce(COLUMNS(['num_bo', 'nome_delegacia', 'cidade', 'bairro', 'logradouro', 'rubrica', 'numero_logradouro',
                         'latitude', 'longitude', 'mes_estatistica'])::VARCHAR, 'nan'),
       coalesce(COLUMNS('^data_')::VARCHAR, 'NaT'),
       coalesce(strftime(hora_ocorrencia_bo, '%Y-%m-%d %H:%M:%S'), 'NaT') AS hora_ocorrencia_bo,
       CASE WHEN flagrante THEN 'True' WHEN NOT flagrante THEN 'False' ELSE 'nan' END AS flagrante
FROM sheet_2021
