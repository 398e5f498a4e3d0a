-- Every record of every usable response, and whether it lies within the date bounds.
WITH records AS (
    SELECT response_id, codigo, fetched_at,
           unnest(from_json(payload, '[{"data":"VARCHAR","valor":"VARCHAR"}]')) AS record
    FROM (SELECT * REPLACE (CASE WHEN json_valid(payload) THEN payload END AS payload) FROM series_responses)
), dated AS (
    SELECT response_id, codigo, fetched_at, record.valor AS valor,
           CASE WHEN regexp_full_match(record.data, '\d\d/\d\d/\d{4}')
                THEN try_strptime(record.data, '%d/%m/%Y')::DATE END AS data
    FROM records
)
SELECT *, data BETWEEN DATE '2022-01-01' AND fetched_at::DATE AS in_bounds
FROM dated
WHERE response_id IN (SELECT response_id FROM dated GROUP BY response_id HAVING count(DISTINCT data) = count(*))
