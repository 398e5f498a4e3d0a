-- uses: silver_rows, indicator_lookups_build
WITH indicators(indicator, classe) AS (
    VALUES ('selic_meta_anual', 'anual'), ('pib_anual_corrente', 'anual'), ('ipca_mensal', 'mensal'),
           ('igp_m_mensal', 'mensal'), ('incc_mensal', 'mensal'),
           ('pib_trimestral_real', 'trimestral'), ('selic_efetiva_diaria', 'diarios')
), cells AS (
    FROM indicator_lookups_build UNPIVOT INCLUDE NULLS (valor FOR indicator IN (COLUMNS(* EXCLUDE (classe, data))))
), wanted AS (
    SELECT data_comunicacao_bo AS reported, unnest((SELECT list(indicators) FROM indicators), recursive := true)
    FROM silver_rows
)
SELECT date_trunc('month', reported)::DATE AS report_month, w.indicator, count(*) - count(reported) AS no_date,
       count(reported) - count(data) AS no_lookup_day, count(data) - count(valor) AS null_value,
       count(valor) AS with_value
FROM wanted AS w LEFT JOIN cells AS c ON c.indicator = w.indicator AND c.classe = w.classe AND c.data = w.reported
GROUP BY ALL
