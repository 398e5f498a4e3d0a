-- The catalogue with each series' frequency class.
SELECT *, CASE
    WHEN serie LIKE '%Diaria%' THEN 'diarios'
    WHEN serie LIKE '%Mensal%' THEN 'mensal'
    WHEN serie LIKE '%Trimestral%' THEN 'trimestral'
    WHEN serie LIKE '%Anual%' OR serie LIKE '%Meta%' THEN 'anual'
END AS classe
FROM series_catalog
