-- uses: current_observations
WITH days AS (
    SELECT cidade, serie, unnest(generate_series(min(data), max(data), INTERVAL 1 DAY))::DATE AS day
    FROM current_observations
    WHERE classe IS NOT NULL
    GROUP BY cidade, serie
)
SELECT d.cidade, d.serie, day AS data, classe, o.data AS observed_on, valor
FROM days AS d ASOF JOIN current_observations AS o ON d.cidade = o.cidade AND d.serie = o.serie AND day >= o.data
WHERE classe <> 'diarios' OR day = o.data
