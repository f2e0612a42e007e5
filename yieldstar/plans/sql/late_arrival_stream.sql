d AS (
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date, period_type, created_at,
         CASE WHEN length(CAST(date_id AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) END AS day
  FROM yield_report
)
SELECT arrival_date, period_type, count(*) AS rows,
       count(*) FILTER (WHERE day IS NOT NULL AND (created_at AT TIME ZONE 'UTC') > day + INTERVAL 30 DAY) AS late_rows
FROM d GROUP BY arrival_date, period_type
