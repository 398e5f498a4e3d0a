-- uses: dated_points
WITH fetches AS (
    FROM dated_points
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY cidade, serie, data, fetched_at ORDER BY point_id DESC) = 1
), changes AS (
    FROM fetches
    QUALIFY [valor] IS DISTINCT FROM lag([valor]) OVER (PARTITION BY cidade, serie, data ORDER BY fetched_at)
)
SELECT cidade, serie, data, (row_number() OVER in_order)::INT AS version_no, valor,
       fetched_at AS valid_from, lead(fetched_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY cidade, serie, data ORDER BY fetched_at)
