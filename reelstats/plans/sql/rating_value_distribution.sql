-- Count and share of all non-null ratings at each rating value.
SELECT rating, count(*) AS n_ratings, count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE rating IS NOT NULL
GROUP BY rating
