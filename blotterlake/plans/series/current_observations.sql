-- Per city, series and date, the valid point fetched last.
-- uses: dated_points
SELECT *, TRY_CAST(valor AS DECIMAL(18, 10)) AS amount
FROM dated_points
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY cidade, serie, data ORDER BY fetched_at DESC, point_id DESC) = 1
