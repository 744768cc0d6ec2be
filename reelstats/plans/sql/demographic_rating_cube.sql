-- Average rating and count over every subset of (gender, age band, occupation) of the latest user line.
WITH cu AS (SELECT * FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
     co AS (SELECT occupation_id, occupation FROM occupations
            QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1),
     x AS (SELECT cu.gender,
                  CASE WHEN cu.age <= 35 THEN '18-35' WHEN cu.age <= 50 THEN '36-50'
                       WHEN cu.age > 50 THEN 'trên 50' END AS age_group,
                  coalesce(CASE WHEN cu.occupation_id IS NOT NULL
                                THEN coalesce(co.occupation, CAST(cu.occupation_id AS VARCHAR)) END,
                           'unknown') AS occupation,
                  r.rating
           FROM ratings r
           LEFT JOIN cu ON r.user_id = cu.user_id
           LEFT JOIN co ON cu.occupation_id = co.occupation_id
           WHERE r.rating IS NOT NULL)
SELECT gender, age_group, occupation,
       CAST(grouping(gender, age_group, occupation) AS INTEGER) AS grouping_id,
       sum(rating) / count(*) AS avg_rating, count(*) AS n_ratings
FROM x GROUP BY CUBE (gender, age_group, occupation)
