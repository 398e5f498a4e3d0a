-- uses: silver_rows, current_observations
WITH totals AS (
    SELECT cidade, year(data_comunicacao_bo)::INT AS report_year, rubrica, count(*) AS row_count
    FROM silver_rows
    WHERE data_comunicacao_bo IS NOT NULL
    GROUP BY ALL
), sized AS (
    SELECT *, (
        SELECT arg_max(amount, data)
        FROM current_observations AS o
        WHERE serie = 'Populacao' AND o.cidade = t.cidade AND amount > 0 AND year(data) <= report_year
    ) AS population
    FROM totals AS t
)
SELECT *, 100000 * row_count::DOUBLE / population AS rate FROM sized
