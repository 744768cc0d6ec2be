-- Each users row's age band.
SELECT user_id, line_no, age,
       CASE WHEN age <= 35 THEN '18-35' WHEN age <= 50 THEN '36-50' WHEN age > 50 THEN 'trên 50' END AS age_group
FROM users
