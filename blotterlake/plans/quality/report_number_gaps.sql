-- uses: folded_rows
WITH numbers AS (
    SELECT DISTINCT station, num_bo,
           CASE WHEN regexp_full_match(ano, '\s*[+-]?(\d+(\.\d*)?|\.\d*)\s*')
                THEN TRY_CAST(regexp_replace(ano, '^\s*([+-]?)(\d*)[.\d\s]*$', '\10\2') AS INT) END AS report_year
    FROM folded_rows
    WHERE station IS NOT NULL AND report_year IS NOT NULL AND num_bo > 0
), steps AS (
    SELECT *, lead(num_bo) OVER (PARTITION BY station, report_year ORDER BY num_bo) AS next_number,
           count(*) OVER (PARTITION BY station, report_year) AS used
    FROM numbers
)
SELECT station, report_year, num_bo + 1 AS first_missing, next_number - 1 AS last_missing,
       next_number - num_bo - 1 AS skipped,
       CASE WHEN skipped > used AND skipped >= 10 THEN 'jump' ELSE 'gap' END AS kind,
       CASE kind WHEN 'gap' THEN skipped ELSE 0 END AS missing
FROM steps
WHERE next_number - num_bo > 1
