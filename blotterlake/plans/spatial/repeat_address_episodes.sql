-- uses: silver_rows
WITH spaced AS (
    SELECT cidade, logradouro, numero_logradouro, data_ocorrencia_bo AS day, report, heading,
           day - lag(day) OVER (PARTITION BY cidade, logradouro, numero_logradouro ORDER BY day) AS quiet_days
    FROM silver_rows
    WHERE city IS NOT NULL AND street IS NOT NULL AND numero_logradouro > 0 AND data_ocorrencia_bo IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (WHERE quiet_days > 30)
           OVER (PARTITION BY cidade, logradouro, numero_logradouro ORDER BY day) AS episode
    FROM spaced
)
SELECT cidade, logradouro, numero_logradouro, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT report) AS reports, count(DISTINCT heading) AS offence_kinds
FROM numbered
GROUP BY cidade, logradouro, numero_logradouro, episode
HAVING reports >= 3
