-- uses: silver_rows
WITH weeks AS (
    SELECT cidade, rubrica, date_trunc('week', data_ocorrencia_bo)::DATE AS week_start, count(*) AS n
    FROM silver_rows
    WHERE city IS NOT NULL AND heading IS NOT NULL AND data_ocorrencia_bo IS NOT NULL
    GROUP BY ALL
), baselines AS (
    SELECT w.*, coalesce(sum(e.n), 0) AS total, coalesce(sum(e.n * e.n), 0) AS squares
    FROM weeks AS w
    LEFT JOIN weeks AS e
      ON e.cidade = w.cidade AND e.rubrica = w.rubrica AND e.week_start BETWEEN w.week_start - 56 AND w.week_start - 7
    WHERE w.n >= 5
    GROUP BY ALL
)
SELECT cidade, rubrica, week_start, n AS row_count, total / 8 AS baseline_mean,
       sqrt(squares / 8 - (total / 8) ** 2) AS baseline_sd
FROM baselines
WHERE 8 * n > total AND (8 * n - total) * (8 * n - total) > 9 * (8 * squares - total * total)
