-- The streamed review load must equal the loaded posts.
SELECT * FROM posts_m
