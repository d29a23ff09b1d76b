SELECT folded AS title, count(*) AS n_listings
FROM assessed
WHERE good
GROUP BY folded
HAVING n_listings * 1000 >= (SELECT count(*) FROM assessed WHERE good)
