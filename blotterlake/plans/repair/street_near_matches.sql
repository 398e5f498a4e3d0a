-- uses: folded_rows
WITH streets AS (SELECT city, street, count(*) AS n FROM folded_rows GROUP BY ALL)
SELECT a.city AS city_key, a.street AS street_a, b.street AS street_b,
       levenshtein(a.street, b.street)::INT AS distance, a.n AS rows_a, b.n AS rows_b
FROM streets AS a JOIN streets AS b ON a.city = b.city AND a.street < b.street
WHERE levenshtein(a.street, b.street) <= 2
