-- uses: silver_rows
SELECT (4 - bit_count(grouping(ano, nome_departamento, nome_seccional, nome_delegacia)))::INT AS depth,
       ano, nome_departamento, nome_seccional, nome_delegacia, count(*) AS row_count, count(DISTINCT report) AS reports
FROM (SELECT ano, upper(trim(COLUMNS('^nome_(departamento|seccional)$'), ' ')), nome_delegacia, report FROM silver_rows)
GROUP BY ROLLUP (ano, nome_departamento, nome_seccional, nome_delegacia)
