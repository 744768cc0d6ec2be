-- Fixed-width report lines of the per-occupation averages, by occupation.
WITH cu AS (SELECT user_id, occupation_id FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
     co AS (SELECT occupation_id, occupation FROM occupations
            QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1),
     s AS (SELECT coalesce(CASE WHEN cu.occupation_id IS NOT NULL
                                THEN coalesce(co.occupation, CAST(cu.occupation_id AS VARCHAR)) END,
                           'unknown') AS occupation,
                  sum(r.rating) / count(*) AS avg_rating, count(*) AS n_ratings
           FROM ratings r
           LEFT JOIN cu ON r.user_id = cu.user_id
           LEFT JOIN co ON cu.occupation_id = co.occupation_id
           WHERE r.rating IS NOT NULL GROUP BY 1),
     c AS (SELECT occupation, occupation AS c1,
                  CASE WHEN isnan(avg_rating) THEN 'NaN' ELSE printf('%.2f', avg_rating) END AS c2,
                  CAST(n_ratings AS VARCHAR) AS c3
           FROM s)
SELECT CASE WHEN length(c1) >= 25 THEN c1 ELSE rpad(c1, 25, ' ') END || ' | ' ||
       CASE WHEN length(c2) >= 10 THEN c2 ELSE rpad(c2, 10, ' ') END || ' | ' || c3 AS line
FROM c ORDER BY occupation
