d AS (
  SELECT period_type,
         CASE WHEN length(CAST(date_id AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) END AS day,
         created_at
  FROM yield_report
),
b AS (
  SELECT period_type,
         CASE WHEN day IS NULL THEN 'invalid_date'
              ELSE CASE WHEN lag < 2 THEN '0-1' WHEN lag <= 7 THEN '2-7' WHEN lag <= 14 THEN '8-14'
                        WHEN lag <= 30 THEN '15-30' WHEN lag <= 90 THEN '31-90' ELSE '91+' END END AS lag_bucket
  FROM (SELECT *, floor((epoch(created_at) - epoch(CAST(day AS TIMESTAMP))) / 86400) AS lag FROM d)
),
g AS (SELECT period_type, lag_bucket, count(*) AS rows FROM b GROUP BY period_type, lag_bucket)
SELECT period_type, lag_bucket, rows, rows / sum(rows) OVER (PARTITION BY period_type) AS share FROM g
