-- uses: silver_rows
WITH placed AS (
    SELECT row_id, cidade, latitude, longitude,
           quantile_disc(latitude, 0.5) OVER (PARTITION BY cidade) AS centre_latitude,
           quantile_disc(longitude, 0.5) OVER (PARTITION BY cidade) AS centre_longitude
    FROM silver_rows
    WHERE located AND city IS NOT NULL
)
SELECT *, 2 * 6371000 * asin(sqrt(
    sin(radians(latitude - centre_latitude) / 2) ** 2
    + cos(radians(latitude)) * cos(radians(centre_latitude)) * sin(radians(longitude - centre_longitude) / 2) ** 2
)) AS distance_m
FROM placed
WHERE distance_m > 50000
