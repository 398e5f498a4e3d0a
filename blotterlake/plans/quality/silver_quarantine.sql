-- uses: silver_rows
SELECT row_id, file_year, num_bo, nome_delegacia, cidade, CASE
    WHEN list_count([*COLUMNS(* EXCLUDE (row_id, file_year))]) = 0 THEN 'blank_row'
    WHEN upper(trim(coalesce(num_bo, ''), ' ')) IN ('', 'NAN', 'NAT', 'NONE', 'NULL') THEN 'missing_number'
    WHEN regexp_full_match(num_bo, '\s*[+-]?\d+(\.\d*)?\s*') THEN 'overflow'
    ELSE 'not_a_number'
END AS reason
FROM occurrences
WHERE row_id NOT IN (SELECT row_id FROM silver_rows)
