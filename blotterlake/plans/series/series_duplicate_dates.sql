-- uses: dated_points
SELECT cidade, serie, data, count(*) AS row_count, count(DISTINCT point_id) AS points,
       count(DISTINCT [valor]) AS distinct_values, bool_or(answers > 1) AS same_fetch_conflict
FROM (SELECT *, count(DISTINCT [valor]) OVER (PARTITION BY cidade, serie, data, fetched_at) AS answers
      FROM dated_points)
GROUP BY cidade, serie, data
HAVING count(*) > 1
