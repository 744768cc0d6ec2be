-- Average rating and count per rater gender code and genre, over every users and movies row.
SELECT gender, genre, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM (SELECT u.gender, r.rating, unnest(string_split(m.genres, '|')) AS genre
      FROM ratings r
      JOIN users u ON r.user_id = u.user_id
      JOIN movies m ON r.movie_id = m.movie_id
      WHERE r.rating IS NOT NULL) t
GROUP BY 1, 2
