-- Each counted rating with the gender and age band of every users row of its user.
SELECT r.user_id, r.movie_id, r.rating, u.gender,
       CASE WHEN u.age <= 35 THEN '18-35' WHEN u.age <= 50 THEN '36-50'
            WHEN u.age > 50 THEN 'trên 50' END AS age_group
FROM ratings r JOIN users u ON r.user_id = u.user_id
WHERE r.rating IS NOT NULL
