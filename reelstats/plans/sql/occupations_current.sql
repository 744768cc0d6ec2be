-- The latest line of each occupation code.
SELECT occupation_id, occupation, line_no FROM occupations
QUALIFY row_number() OVER (PARTITION BY occupation_id ORDER BY line_no DESC) = 1
