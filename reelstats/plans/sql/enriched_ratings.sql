-- Every ratings row with the rater's current gender, age band, occupation and the rating year.
WITH cu AS (SELECT * FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
     co AS (SELECT occupation_id, occupation FROM occupations
            QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1),
     r AS (SELECT *, try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs FROM ratings)
SELECT r.user_id, r.movie_id, r.rating, r.ts, cu.gender,
       CASE WHEN cu.age <= 35 THEN '18-35' WHEN cu.age <= 50 THEN '36-50'
            WHEN cu.age > 50 THEN 'trên 50' END AS age_group,
       coalesce(CASE WHEN cu.occupation_id IS NOT NULL
                     THEN coalesce(co.occupation, CAST(cu.occupation_id AS VARCHAR)) END,
                'unknown') AS occupation,
       CASE WHEN r.secs BETWEEN -62135596800 AND 253402300799
            THEN CAST(year(make_timestamp(r.secs * 1000000)) AS VARCHAR) ELSE 'unknown' END AS rating_year
FROM r
LEFT JOIN cu ON r.user_id = cu.user_id
LEFT JOIN co ON cu.occupation_id = co.occupation_id
