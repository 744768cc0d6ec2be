-- Average rating and count per genre; a rating counts once per genre element of each movies row.
SELECT genre, sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM (SELECT r.rating, unnest(string_split(m.genres, '|')) AS genre
      FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
      WHERE r.rating IS NOT NULL) t
GROUP BY genre
ORDER BY avg_rating DESC, genre
