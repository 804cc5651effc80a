-- Reviews, mean score, total likes and latest review per product.
SELECT product, CAST(COUNT(*) AS BIGINT) AS n_posts, AVG(score) AS avg_score,
       CAST(SUM(COALESCE(likes, 0)) AS BIGINT) AS total_likes, MAX(postdate) AS last_post
FROM posts_m GROUP BY product
