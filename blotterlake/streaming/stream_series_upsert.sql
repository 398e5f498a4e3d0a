-- uses: current_observations
SELECT cidade, serie, data, valor, fetched_at, point_id FROM current_observations
