WITH files AS (
    SELECT 1 AS delivery, * FROM occurrences UNION ALL BY NAME SELECT 2 AS delivery, * FROM occurrences_reissue
), cells AS (
    SELECT *, upper(trim(text, ' ')) IN ('', 'NAN', 'NAT', 'NONE', 'NULL') AS placeholder
    FROM files UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (delivery, row_id, file_year))))
)
SELECT delivery, file_year, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (WHERE placeholder) AS placeholders,
       count(DISTINCT text) FILTER (WHERE NOT placeholder) AS distinct_values,
       (max(length(text)) FILTER (WHERE NOT placeholder))::INT AS max_length, count(text) = 0 AS absent
FROM cells
GROUP BY delivery, file_year, column_name
