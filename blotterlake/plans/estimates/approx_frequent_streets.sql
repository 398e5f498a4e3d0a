-- uses: silver_rows
SELECT cidade, logradouro, count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM silver_rows
WHERE city IS NOT NULL AND street IS NOT NULL
GROUP BY cidade, logradouro
QUALIFY approx_rows * 10000 > total_rows
