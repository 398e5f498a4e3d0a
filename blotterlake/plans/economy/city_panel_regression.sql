-- uses: silver_rows, current_observations
WITH panel AS (
    SELECT cidade, date_trunc('month', data) AS month, last(amount ORDER BY data) AS x
    FROM current_observations
    WHERE serie = 'Emprego_Mensal' AND data < DATE '2025-10-01'
    GROUP BY cidade, month
    HAVING x IS NOT NULL
), counts AS (
    SELECT heading AS rubrica, cidade, date_trunc('month', data_comunicacao_bo) AS month, count(*) AS n
    FROM silver_rows
    WHERE heading IS NOT NULL
    GROUP BY ALL
), cities AS (
    SELECT rubrica, cidade, count(x) AS entries, sum(coalesce(n, 0)) AS row_count,
           regr_sxy(coalesce(n, 0), x) AS sxy, regr_sxx(coalesce(n, 0), x) AS sxx
    FROM (SELECT DISTINCT rubrica FROM counts) LEFT JOIN panel ON true LEFT JOIN counts USING (rubrica, cidade, month)
    GROUP BY rubrica, cidade
)
SELECT rubrica, count(cidade) AS cities, sum(entries)::BIGINT AS entries, sum(row_count)::BIGINT AS row_count,
       sum(sxy) / nullif(sum(sxx), 0) AS slope
FROM cities
GROUP BY rubrica
