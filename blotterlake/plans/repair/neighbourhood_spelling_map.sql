-- uses: folded_rows
SELECT city AS city_key, bairro, count(*) AS row_count,
       first(bairro) OVER (PARTITION BY city, neighbourhood ORDER BY count(*) DESC, bairro) AS canonical_bairro,
       (sum(count(*)) OVER (PARTITION BY city, neighbourhood))::BIGINT AS neighbourhood_rows
FROM folded_rows
WHERE city IS NOT NULL AND neighbourhood IS NOT NULL
GROUP BY city, neighbourhood, bairro
