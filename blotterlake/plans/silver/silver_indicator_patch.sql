-- uses: silver_rows, lookup_editions, indicators_by_day
WITH cells AS (
    UNPIVOT lookup_editions ON COLUMNS(* EXCLUDE (edition, classe, data)) INTO NAME indicator VALUE valor
), compared AS (
    SELECT data, indicator, max(valor) FILTER (WHERE edition = 'previous') AS was,
           max(valor) FILTER (WHERE edition = 'latest') AS now
    FROM cells
    GROUP BY ALL
), changes AS (
    SELECT data, (count(*) - count(was))::INT AS filled, count(was)::INT AS revised
    FROM compared
    WHERE was IS DISTINCT FROM now
    GROUP BY data
)
SELECT row_id, data_comunicacao_bo, indicators_by_day.* EXCLUDE (data), filled, revised
FROM silver_rows
JOIN changes ON changes.data = data_comunicacao_bo
LEFT JOIN indicators_by_day ON indicators_by_day.data = data_comunicacao_bo
