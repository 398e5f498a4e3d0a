-- uses: enriched_rows
SELECT * EXCLUDE (descr_subtipolocal, data_hora_registro)
FROM enriched_rows
WHERE if(delivery = 2, file_year = 2025, ano <> '2025' OR NOT EXISTS (FROM occurrences_reissue WHERE file_year = 2025))
