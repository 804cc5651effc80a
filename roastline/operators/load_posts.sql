-- The loaded posts table.
SELECT * FROM posts_m
