-- Silver rows whose non-missing names are folded. DuckDB has no compatibility decomposition, so the
-- no-break space and the ordinal marks, which are all that the files hold of it, are mapped by hand.
-- uses: silver_rows
SELECT row_id, ano, num_bo, bairro, numero_logradouro, hora_ocorrencia_bo,
       trim(regexp_replace(
           upper(strip_accents(
               translate(COLUMNS('^(station|city|neighbourhood|street|heading)$'), chr(160) || 'ºª', ' oa')
           )),
           '\s+', ' ', 'g'
       ), ' ')
FROM silver_rows
