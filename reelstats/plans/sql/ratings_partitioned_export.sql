-- Rows of the ratings table per UTC rating year partition.
WITH r AS (SELECT try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS secs FROM ratings)
SELECT CASE WHEN secs BETWEEN -62135596800 AND 253402300799
            THEN CAST(year(make_timestamp(secs * 1000000)) AS VARCHAR) ELSE 'unknown' END AS rating_year,
       count(*) AS n_rows
FROM r GROUP BY 1
