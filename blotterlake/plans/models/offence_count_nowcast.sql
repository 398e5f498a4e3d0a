-- uses: silver_rows
WITH offences AS (
    SELECT heading AS rubrica, date_trunc('month', data_ocorrencia_bo)::DATE AS event_month,
           date_diff('month', data_ocorrencia_bo, DATE '2025-06-01') AS age,
           greatest(date_diff('month', data_ocorrencia_bo, data_comunicacao_bo), 0) AS delay
    FROM silver_rows
    WHERE heading IS NOT NULL AND data_ocorrencia_bo >= DATE '2022-01-01' AND age >= 0
), steps AS (
    SELECT rubrica, step,
           count(*) FILTER (WHERE delay <= if(step = 14, age, step + 1))
               / nullif(count(*) FILTER (WHERE delay <= step), 0) AS factor
    FROM (SELECT *, unnest(range(least(age, 15))) AS step FROM offences)
    GROUP BY ALL
), months AS (
    SELECT rubrica, event_month, age,
           count(*) FILTER (WHERE delay <= age) AS known_count, count(*) FILTER (WHERE delay > age) AS later_count
    FROM offences
    WHERE age < 14
    GROUP BY ALL
)
SELECT m.rubrica, event_month, known_count, known_count * coalesce(product(factor), 1) AS estimate, later_count
FROM months AS m LEFT JOIN steps AS s ON s.rubrica = m.rubrica AND s.step >= m.age
GROUP BY m.rubrica, event_month, known_count, later_count
