-- uses: current_observations
WITH series AS (
    SELECT cidade, serie, count(*) AS observations, min(data) AS first_obs, max(data) AS last_obs,
           count(*) - count(amount) AS unreadable, max(gap)::INT AS longest_gap_days,
           MAP {'diarios': 'day', 'mensal': 'month', 'trimestral': 'quarter',
               'anual': 'year'}[any_value(classe)] AS unit
    FROM (SELECT *, data - lag(data) OVER (PARTITION BY cidade, serie ORDER BY data) AS gap FROM current_observations)
    GROUP BY cidade, serie
), days AS (
    SELECT cidade, serie, unit, unnest(generate_series(first_obs, last_obs, INTERVAL 1 DAY))::DATE AS data FROM series
), empty_periods AS (
    SELECT cidade, serie
    FROM days LEFT JOIN current_observations USING (cidade, serie, data)
    WHERE unit <> 'day' OR isodow(data) <= 5
    GROUP BY cidade, serie, date_trunc(unit, data)
    HAVING count(point_id) = 0
)
SELECT * EXCLUDE (unit),
       if(unit IS NULL, NULL, (SELECT count(*) FROM empty_periods AS e
           WHERE e.cidade = s.cidade AND e.serie = s.serie))::INT
           AS skipped_periods,
       ((SELECT max(fetched_at)::DATE FROM local_series) - last_obs)::INT AS stale_days
FROM series AS s
