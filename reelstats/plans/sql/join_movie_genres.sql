-- Each counted rating with the genre text of every catalogue row of its movie.
SELECT r.user_id, r.movie_id, r.rating, m.genres
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id
WHERE r.rating IS NOT NULL
