-- The silver rows of both downloads with the indicators of their report date.
-- uses: typed_rows, indicators_by_day
SELECT * EXCLUDE (data)
FROM typed_rows LEFT JOIN indicators_by_day ON data = data_comunicacao_bo
WHERE num_bo IS NOT NULL
