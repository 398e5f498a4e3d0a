-- uses: series_response_records
WITH chosen AS (
    SELECT response_id, fetched_at::DATE AS run_date
    FROM series_responses
    QUALIFY row_number() OVER (PARTITION BY run_date, codigo ORDER BY fetched_at DESC, response_id DESC) = 1
), series AS (
    SELECT run_date, classe, serie, posicao, count(*) AS observations, min(data) AS first_day, max(data) AS last_day
    FROM chosen JOIN series_response_records USING (response_id) JOIN series_catalog USING (serie)
    WHERE classe IS NOT NULL
    GROUP BY ALL
), writes AS (
    SELECT classe, run_date AS written_on, serie AS anchor,
           (count(*) OVER (PARTITION BY run_date, classe))::INT AS series_count,
           if(classe = 'diarios', observations, last_day - first_day + 1) AS day_count, first_day, last_day
    FROM series
    QUALIFY row_number() OVER (PARTITION BY run_date, classe ORDER BY posicao, serie) = 1
)
SELECT *
FROM (SELECT DISTINCT run_date FROM chosen) JOIN writes ON written_on <= run_date
QUALIFY row_number() OVER (PARTITION BY run_date, classe ORDER BY written_on DESC) = 1
