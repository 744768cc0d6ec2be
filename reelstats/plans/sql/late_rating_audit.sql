-- Per delivered file: rows, unreadable times, rows over seven days late and rows from the future.
WITH r AS (
  SELECT file_name, loaded_at,
         try_cast(regexp_extract(ts, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS s
  FROM ratings),
x AS (SELECT file_name, loaded_at,
             CASE WHEN s BETWEEN -62135596800 AND 253402300799 THEN s END AS secs FROM r)
SELECT file_name, max(loaded_at) AS loaded_at, count(*) AS n_rows,
       count(*) FILTER (WHERE secs IS NULL) AS n_unreadable_ts,
       count(*) FILTER (WHERE secs * 1000000 < epoch_us(loaded_at) - 604800000000) AS n_late,
       count(*) FILTER (WHERE secs * 1000000 > epoch_us(loaded_at)) AS n_future
FROM x GROUP BY file_name
