-- uses: near_pairs
SELECT row_id, count(*) FILTER (WHERE days_before > 0) AS precedents,
       min(days_before) FILTER (WHERE days_before > 0) AS days_since_last
FROM near_pairs
GROUP BY row_id
