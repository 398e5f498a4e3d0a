-- uses: archive_cells
WITH headers AS (
    SELECT file_name, generate_subscripts(header_cells, 1)::INT AS ordinal, unnest(header_cells) AS header_text
    FROM archive_files
), named AS (
    SELECT *, CASE
        WHEN ordinal = min(ordinal) FILTER (WHERE upper(header_text) = 'ANO_BO') OVER (PARTITION BY file_name)
            THEN 'ano'
        ELSE replace(strip_accents(translate(header_text, 'ºª', 'oa')), 'DESC_', 'DESCRICAO_')
    END AS silver_name
    FROM headers
), filled AS (
    SELECT file_name, ordinal, count(*) AS n
    FROM archive_cells
    WHERE upper(trim(cell, ' ')) NOT IN ('', 'NAN', 'NAT', 'NONE', 'NULL')
    GROUP BY ALL
)
SELECT named.*,
       CASE WHEN silver_name LIKE '%HORA%' THEN 'timestamp'
            WHEN silver_name LIKE '%DATA%' THEN 'date'
            WHEN upper(silver_name) IN ('LATITUDE', 'LONGITUDE') THEN 'decimal'
            WHEN upper(silver_name) IN ('NUM_BO', 'NUMERO_LOGRADOURO', 'MES_ESTATISTICA') THEN 'int'
            ELSE 'string' END AS silver_type,
       count(silver_name) OVER (PARTITION BY file_name, upper(silver_name)) > 1 AS collides,
       coalesce(n, 0) AS filled_cells
FROM named LEFT JOIN filled USING (file_name, ordinal)
