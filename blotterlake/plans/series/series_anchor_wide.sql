-- uses: series_daily_fill
WITH ranked AS (
    SELECT *, list_position(['Precos_Mensal', 'Aluguel_Mensal', 'Emprego_Mensal', 'Meta_Obras_Mensal'], serie) AS place
    FROM series_daily_fill
), anchored AS (
    SELECT *, arg_min(serie, place) OVER (PARTITION BY cidade) AS anchor FROM ranked WHERE place > 0
)
SELECT cidade, data, anchor,
       max(valor) FILTER (WHERE place = 1) AS precos_mensal, max(valor) FILTER (WHERE place = 2) AS aluguel_mensal,
       max(valor) FILTER (WHERE place = 3) AS emprego_mensal, max(valor) FILTER (WHERE place = 4) AS meta_obras_mensal
FROM anchored
GROUP BY cidade, data, anchor
HAVING bool_or(serie = anchor)
