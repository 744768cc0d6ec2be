-- The three fields every rating analysis needs.
SELECT user_id, movie_id, rating FROM ratings
