-- uses: silver_rows
WITH months AS (
    SELECT cidade, rubrica, date_trunc('month', data_comunicacao_bo)::DATE AS month, count(*) AS n
    FROM silver_rows
    WHERE data_comunicacao_bo IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT m.cidade, m.rubrica, m.month AS report_month, m.n AS row_count,
           sum(if(e.month + INTERVAL 1 YEAR = m.month, e.n, 0))::BIGINT AS prior_count,
           sum(if(year(e.month) = year(m.month), e.n, 0))::BIGINT AS ytd_count,
           sum(if(year(e.month) = year(m.month) - 1, e.n, 0))::BIGINT AS prior_ytd_count
    FROM months AS m
    JOIN months AS e
      ON e.cidade IS NOT DISTINCT FROM m.cidade AND e.rubrica IS NOT DISTINCT FROM m.rubrica
     AND month(e.month) <= month(m.month)
    GROUP BY ALL
)
SELECT *, (row_count - prior_count) / nullif(prior_count, 0) AS change_ratio FROM compared
