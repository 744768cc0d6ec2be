-- Each user's average rating and count per genre.
SELECT user_id, genre, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM (SELECT r.user_id, r.rating, unnest(string_split(m.genres, '|')) AS genre
      FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
      WHERE r.rating IS NOT NULL AND r.user_id IS NOT NULL) t
GROUP BY 1, 2
