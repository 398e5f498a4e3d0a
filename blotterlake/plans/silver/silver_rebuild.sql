-- uses: enriched_rows
SELECT * EXCLUDE (delivery, descr_subtipolocal, data_hora_registro) FROM enriched_rows WHERE delivery = 1
