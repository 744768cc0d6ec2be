-- Per-movie average with its two-decimal report text.
SELECT movie_id, avg_rating,
       CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS avg_text
FROM (SELECT movie_id, sum(rating) / count(*) AS avg_rating
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id) s
