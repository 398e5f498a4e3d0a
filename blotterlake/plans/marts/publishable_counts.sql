-- uses: silver_rows
WITH rows_4 AS (
    SELECT year(data_comunicacao_bo)::INT AS report_year, heading, city, neighbourhood,
           if(count(*) OVER (PARTITION BY report_year, heading, city, neighbourhood) >= 5, 4, NULL) AS depth
    FROM silver_rows
), rows_3 AS (
    SELECT * REPLACE (
        coalesce(depth, if(count(*) OVER (PARTITION BY depth, report_year, heading, city) >= 5, 3, NULL)) AS depth
    )
    FROM rows_4
), rows_2 AS (
    SELECT * REPLACE (
        coalesce(depth, if(count(*) OVER (PARTITION BY depth, report_year, heading) >= 5, 2, NULL)) AS depth
    )
    FROM rows_3
), rows_1 AS (
    SELECT * REPLACE (coalesce(depth, if(count(*) OVER (PARTITION BY depth, report_year) >= 5, 1, 0)) AS depth)
    FROM rows_2
)
SELECT depth, if(depth >= 1, report_year, NULL) AS report_year, if(depth >= 2, heading, NULL) AS rubrica,
       if(depth >= 3, city, NULL) AS cidade, if(depth = 4, neighbourhood, NULL) AS bairro, count(*) AS row_count
FROM rows_1
GROUP BY ALL
