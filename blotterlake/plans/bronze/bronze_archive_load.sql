-- uses: archive_rows
SELECT line_id, file_year, ano, cells['NUM_BO'] AS num_bo, cells['CIDADE'] AS cidade, cells['BAIRRO'] AS bairro,
       cells['LOGRADOURO'] AS logradouro, cells['DATA_OCORRÊNCIA_BO'] AS data_ocorrencia_bo,
       cells['DESC_PERÍODO'] AS desc_periodo, cells['DESCR_CONDUTA'] AS descr_conduta,
       cells['MES_ESTATISTICA'] AS mes_estatistica, filled_cells
FROM archive_rows
