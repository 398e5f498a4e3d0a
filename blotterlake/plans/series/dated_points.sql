-- The points of the per-city series that have a readable date, with their class and whether they are valid.
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(data_obs, '\d\d/\d\d/\d{4}')
                   THEN try_strptime(data_obs, '%d/%m/%Y')::DATE END AS data
    FROM local_series
)
SELECT *, data BETWEEN DATE '2022-01-01' AND fetched_at::DATE AS is_valid, CASE
    WHEN serie LIKE '%Diaria%' THEN 'diarios'
    WHEN serie LIKE '%Mensal%' THEN 'mensal'
    WHEN serie LIKE '%Trimestral%' THEN 'trimestral'
    WHEN serie LIKE '%Anual%' OR serie LIKE '%Meta%' THEN 'anual'
END AS classe
FROM dated
WHERE data IS NOT NULL
