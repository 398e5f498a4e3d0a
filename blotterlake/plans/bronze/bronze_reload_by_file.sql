-- uses: bronze_rows
SELECT *
FROM bronze_rows
WHERE delivery = if(file_year = 2025 AND EXISTS (FROM occurrences_reissue WHERE file_year = 2025), 2, 1)
