-- Every two located offences of one heading within 7 days and 200 metres, each with itself included.
-- uses: silver_rows
WITH placed AS (
    SELECT row_id, heading, data_ocorrencia_bo AS day, radians(latitude) AS lat, radians(longitude) AS lon
    FROM silver_rows
    WHERE located
)
SELECT a.row_id, b.row_id AS other, days_before::INT AS days_before
FROM (SELECT *, unnest(range(-7, 8)) AS days_before FROM placed) AS a
JOIN placed AS b ON b.heading = a.heading AND b.day = a.day - days_before::INT
WHERE 2 * 6371000 * asin(sqrt(least(1,
    sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 200
