-- Each review with the review author's last purchase of the item at or before the review.
SELECT p.username, p.postdate, p.barcode, p.product, p.score, p.title, p.text, p.likes,
       (SELECT MAX(l.orderdate) FROM client_lines l
        WHERE l.username = p.username AND l.barcode = p.barcode AND l.orderdate <= p.postdate) AS endorsed
FROM posts_m p
