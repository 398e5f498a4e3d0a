-- uses: silver_rows, indicators_by_day
WITH means AS (
    SELECT indicator, date_trunc('month', data) AS month, round(avg(TRY_CAST(valor AS DECIMAL(18, 10))), 12) AS x
    FROM (UNPIVOT indicators_by_day ON COLUMNS(* EXCLUDE (data)) INTO NAME indicator VALUE valor)
    GROUP BY ALL
), counts AS (
    SELECT heading AS rubrica, date_trunc('month', data_comunicacao_bo) AS month, count(*) AS n
    FROM silver_rows
    WHERE heading IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT rubrica, unnest(generate_series(DATE '2022-01-01', DATE '2025-09-01', INTERVAL 1 MONTH)) AS month
    FROM (SELECT DISTINCT rubrica FROM counts)
), wanted AS (
    SELECT *, unnest(['selic_meta_anual', 'pib_anual_corrente', 'ipca_mensal', 'igp_m_mensal', 'incc_mensal',
                      'pib_trimestral_real', 'selic_efetiva_diaria']) AS indicator
    FROM (SELECT rubrica, month, coalesce(n, 0) AS y, unnest(range(7))::INT AS lag_months
          FROM series LEFT JOIN counts USING (rubrica, month))
)
SELECT rubrica, w.indicator, lag_months, count(x)::INT AS months,
       if(count(x) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) FILTER (WHERE x IS NOT NULL) > 1,
          corr(y, x), NULL) AS correlation
FROM wanted AS w LEFT JOIN means AS m ON m.indicator = w.indicator AND m.month = w.month - to_months(lag_months)
GROUP BY rubrica, w.indicator, lag_months
