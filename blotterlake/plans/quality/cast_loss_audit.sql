-- uses: typed_rows
WITH texts AS (
    FROM occurrences UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS('^(num|mes|data|hora)|itude$')))
), outcomes AS (
    FROM (SELECT row_id, COLUMNS('^(num|mes|data|hora)|itude$') IS NOT NULL FROM typed_rows WHERE delivery = 1)
    UNPIVOT (reads FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), counted AS (
    SELECT file_year, column_name, text, reads, count(*) AS n,
           upper(trim(coalesce(text, ''), ' ')) IN ('', 'NAN', 'NAT', 'NONE', 'NULL') AS gap
    FROM texts JOIN outcomes USING (row_id, column_name)
    GROUP BY ALL
)
SELECT file_year, column_name, sum(if(gap, n, 0))::BIGINT AS missing, sum(if(reads, n, 0))::BIGINT AS converted,
       sum(if(gap OR reads, 0, n))::BIGINT AS lost,
       first(text ORDER BY n DESC, text) FILTER (WHERE NOT gap AND NOT reads) AS top_lost
FROM counted
GROUP BY file_year, column_name
