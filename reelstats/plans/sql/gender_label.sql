-- Each users row's report label for its gender code.
SELECT user_id, line_no, gender, CASE WHEN gender = 'M' THEN 'nam' ELSE 'nữ' END AS gender_label
FROM users
