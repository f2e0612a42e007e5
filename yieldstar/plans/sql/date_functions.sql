-- STANDALONE
WITH
d AS (SELECT DISTINCT date_id FROM yield_report),
p AS (
  SELECT date_id,
         CASE WHEN length(CAST(date_id AS VARCHAR)) = 8 AND date_id >= 10000101
              THEN CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) END AS day
  FROM d
)
SELECT date_id, day AS report_date, CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(month(day) AS INTEGER) AS month, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       CAST(dayofweek(day) AS INTEGER) AS day_of_week, dayofweek(day) IN (0, 6) AS is_weekend,
       CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_key, strftime(day, '%B') AS month_name,
       strftime(day, '%b %Y') AS month_label,
       'Q' || CAST(quarter(day) AS VARCHAR) || ' ' || CAST(year(day) AS VARCHAR) AS quarter_str,
       CAST(date_trunc('month', day) AS DATE) AS month_start, CAST(date_trunc('week', day) AS DATE) AS week_start,
       CAST(day AS TIMESTAMP) >= TIMESTAMP '2025-12-17 00:00:00' AS in_look_back,
       CAST(date_trunc('month', day) + INTERVAL 1 MONTH AS DATE) AS next_month_start
FROM p
