SELECT min(Interest) AS Interest, count(DISTINCT UserID) AS users,
       CAST(count(DISTINCT UserID) AS DOUBLE) / (SELECT count(*) FROM users) AS share
FROM users_interests GROUP BY strip_accents(lower(Interest))
