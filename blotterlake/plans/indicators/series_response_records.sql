-- uses: usable_records, classified_series
SELECT response_id, serie, data, classe, valor, fetched_at
FROM usable_records JOIN classified_series USING (codigo)
WHERE in_bounds
