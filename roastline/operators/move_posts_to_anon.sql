-- Anonymous posts after moving the posts of every requested client: per post
-- time the post of the lowest username (then lowest content) is kept.
, users AS (
  SELECT DISTINCT rtrim(username) AS username FROM client_deletions
  WHERE rtrim(username) IN (SELECT username FROM clients)
),
moved AS (
  SELECT p.*, ROW_NUMBER() OVER (PARTITION BY postdate ORDER BY username, barcode NULLS LAST, product NULLS LAST,
         score NULLS LAST, title NULLS LAST, text NULLS LAST, likes NULLS LAST, endorsed NULLS LAST) AS pos
  FROM posts_m p WHERE p.username IN (SELECT username FROM users)
)
SELECT postdate, barcode, product, score, title, text, likes, endorsed FROM moved WHERE pos = 1
