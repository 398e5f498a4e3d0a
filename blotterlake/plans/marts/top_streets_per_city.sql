-- uses: silver_rows
WITH streets AS (
    SELECT cidade, logradouro, count(DISTINCT report) AS reports
    FROM silver_rows
    WHERE city IS NOT NULL AND street IS NOT NULL
    GROUP BY ALL
)
SELECT cidade, (row_number() OVER ranking)::INT AS street_rank, logradouro, reports,
       sum(reports) OVER ranking / sum(reports) OVER (PARTITION BY cidade) AS cumulative_share
FROM streets
WINDOW ranking AS (PARTITION BY cidade ORDER BY reports DESC, logradouro)
QUALIFY street_rank <= 10
