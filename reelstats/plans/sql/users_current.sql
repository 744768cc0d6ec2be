-- The latest line of each user.
SELECT user_id, gender, age, occupation_id, zip_code, line_no FROM users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY line_no DESC) = 1
