-- Review scores outside 0 to 5.
SELECT 'posts' AS table_name, 'score_range' AS rule, concat_ws('|', COALESCE(CAST(username AS VARCHAR), ''), COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM posts_m WHERE score < 0 OR score > 5 GROUP BY 3
UNION ALL
SELECT 'anonyposts' AS table_name, 'score_range' AS rule, concat_ws('|', COALESCE(strftime(postdate, '%Y-%m-%d %H:%M:%S'), '')) AS row_key, CAST(COUNT(*) AS BIGINT) AS n_rows FROM anonyposts WHERE score < 0 OR score > 5 GROUP BY 3
