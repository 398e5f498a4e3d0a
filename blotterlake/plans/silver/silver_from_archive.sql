-- uses: archive_rows
WITH named AS (
    SELECT line_id, ano, cells['NUM_BO'] AS num_bo, cells['NOME_DELEGACIA'] AS nome_delegacia,
           cells['CIDADE'] AS cidade, cells['BAIRRO'] AS bairro, cells['LOGRADOURO'] AS logradouro,
           cells['NUMERO_LOGRADOURO'] AS numero_logradouro,
           cells['LATITUDE'] AS latitude, cells['LONGITUDE'] AS longitude, cells['RUBRICA'] AS rubrica,
           cells['MES_ESTATISTICA'] AS mes_estatistica, cells['DATA_COMUNICACAO_BO'] AS data_comunicacao_bo,
           cells['DATA_OCORRÊNCIA_BO'] AS data_ocorrencia_bo, cells
    FROM archive_rows
), typed AS (
    SELECT line_id, ano,
           upper(trim(COLUMNS('^(nome_delegacia|cidade|bairro|logradouro|rubrica)$'), ' ')),
           CASE WHEN regexp_full_match(COLUMNS('^(num|mes)'), '\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*')
                THEN TRY_CAST(regexp_replace(COLUMNS('^(num|mes)'), '^\s*([+-]?)(\d*)[.\d\s]*$', '\10\2') AS INT) END,
           TRY_CAST(COLUMNS('itude$') AS DECIMAL(18, 10)),
           CASE WHEN regexp_full_match(COLUMNS('^data_'), '\d{4}-\d\d-\d\d')
               THEN TRY_CAST(COLUMNS('^data_') AS DATE) END,
           CASE WHEN regexp_full_match(cells['HORA_OCORRÊNCIA_BO'], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(cells['HORA_OCORRÊNCIA_BO'], '%Y-%m-%d %H:%M:%S') END AS hora_ocorrencia_bo,
           CASE WHEN regexp_full_match(cells['DATA_HORA_REGISTRO'], '\d{4}-\d\d-\d\d')
                THEN try_strptime(cells['DATA_HORA_REGISTRO'], '%Y-%m-%d') END AS data_hora_registro,
           cells['DATA_CARGA'] AS data_carga, cells['DESC_PERÍODO'] AS descricao_periodo,
           cells['DESCR_TIPOLOCAL'] AS descr_tipolocal, cells['DESCR_CONDUTA'] AS descr_conduta,
           cells['NOME_DELEGACIA_CIRCUNSCRIÇÃO'] AS nome_delegacia_circunscricao
    FROM named
)
SELECT * FROM typed WHERE num_bo IS NOT NULL
