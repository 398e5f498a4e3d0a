-- uses: current_observations
WITH months AS (
    SELECT cidade, serie, date_trunc('month', data)::DATE AS obs_month, last(amount ORDER BY data) AS monthly_pct
    FROM current_observations
    WHERE serie IN ('Precos_Mensal', 'Aluguel_Mensal')
    GROUP BY ALL
)
SELECT *, (
    SELECT if(count(e.monthly_pct) = 12, product(1 + e.monthly_pct / 100), NULL)
    FROM months AS e
    WHERE e.cidade = m.cidade AND e.serie = m.serie AND datediff('month', e.obs_month, m.obs_month) BETWEEN 0 AND 11
) AS factor_12m
FROM months AS m
