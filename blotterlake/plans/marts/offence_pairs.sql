-- uses: silver_rows
WITH offences AS (
    SELECT report, heading, count(*) OVER (PARTITION BY heading) AS reports
    FROM (SELECT DISTINCT report, heading FROM silver_rows WHERE heading IS NOT NULL)
), pairs AS (
    SELECT a.heading AS rubrica_a, b.heading AS rubrica_b, count(*) AS reports_both, a.reports AS reports_a,
           b.reports AS reports_b
    FROM offences AS a JOIN offences AS b ON a.report IS NOT DISTINCT FROM b.report AND a.heading < b.heading
    GROUP BY ALL
)
SELECT *, reports_both * (SELECT count(DISTINCT report) FROM offences) / (reports_a * reports_b) AS lift FROM pairs
