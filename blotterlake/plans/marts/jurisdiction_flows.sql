-- uses: silver_rows
WITH flows AS (
    SELECT upper(trim(nome_delegacia_circunscricao, ' ')) AS responsible, station AS registered_at,
           count(DISTINCT report) AS reports
    FROM silver_rows
    WHERE station IS NOT NULL AND responsible NOT IN ('', 'NAN', 'NAT', 'NONE', 'NULL')
    GROUP BY ALL
)
SELECT *, reports / sum(reports) OVER (PARTITION BY responsible) AS share FROM flows
