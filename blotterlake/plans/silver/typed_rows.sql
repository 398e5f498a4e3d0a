-- The bronze rows of both downloads with their silver values, before any row is dropped.
-- uses: bronze_rows
SELECT delivery, row_id, file_year, ano, nome_departamento, nome_seccional, nome_delegacia_circunscricao,
       desc_periodo AS descricao_periodo, descr_tipolocal, descr_subtipolocal, descr_conduta, natureza_apurada,
       upper(trim(COLUMNS('^(nome_delegacia|cidade|bairro|logradouro|rubrica)$'), ' ')),
       CASE WHEN regexp_full_match(COLUMNS('^(num|mes)'), '\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*')
            THEN TRY_CAST(regexp_replace(COLUMNS('^(num|mes)'), '^\s*([+-]?)(\d*)[.\d\s]*$', '\10\2') AS INT) END,
       TRY_CAST(COLUMNS('itude$') AS DECIMAL(18, 10)),
       CASE WHEN regexp_full_match(COLUMNS('^data_.*_bo$'), '\d{4}-\d\d-\d\d')
            THEN TRY_CAST(COLUMNS('^data_.*_bo$') AS DATE) END,
       CASE WHEN regexp_full_match(hora_ocorrencia_bo, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(hora_ocorrencia_bo, '%Y-%m-%d %H:%M:%S') END AS hora_ocorrencia_bo,
       CASE WHEN regexp_full_match(data_hora_registro, '\d{4}-\d\d-\d\d')
            THEN try_strptime(data_hora_registro, '%Y-%m-%d') END AS data_hora_registro
FROM bronze_rows
