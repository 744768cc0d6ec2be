-- Each movie's average if its raters were made up like all users, by gender and age band.
WITH u AS (
  SELECT user_id, struct_pack(gender := gender, band := CASE WHEN age <= 35 THEN 1 WHEN age <= 50 THEN 2
                                                             WHEN age > 50 THEN 3 END)::VARCHAR AS audience
  FROM users QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
g AS (SELECT audience, count(*) / (SELECT count(*) FROM u) AS share FROM u GROUP BY audience),
a AS (SELECT movie_id, audience, sum(rating) AS total, count(*) AS n
      FROM ratings JOIN u USING (user_id) WHERE rating IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, sum(total) / sum(n) AS avg_rating, CAST(sum(n) AS BIGINT) AS n_ratings,
       sum(share * total / n) / sum(share) AS balanced_rating, sum(share) AS represented_share
FROM a JOIN g USING (audience) GROUP BY movie_id
