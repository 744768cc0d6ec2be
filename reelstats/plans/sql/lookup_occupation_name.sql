-- Each user's current occupation name, else the code as text.
WITH cu AS (SELECT user_id, occupation_id FROM users
            QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1),
     co AS (SELECT occupation_id, occupation FROM occupations
            QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1)
SELECT cu.user_id,
       CASE WHEN cu.occupation_id IS NOT NULL
            THEN coalesce(co.occupation, CAST(cu.occupation_id AS VARCHAR)) END AS occupation
FROM cu LEFT JOIN co ON cu.occupation_id = co.occupation_id
