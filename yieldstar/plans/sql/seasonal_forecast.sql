p AS (
  SELECT crop_name, CAST(month(report_month) AS INTEGER) AS calendar_month,
         CAST({{hq:{{cents:sum(yield_mt)}}|count(yield_mt) * 100|1}} AS DECIMAL(14,1)) AS avg1,
         CAST(round(stddev_samp(CAST(yield_mt AS DOUBLE)), 1) AS DECIMAL(14,1)) AS sd1
  FROM mv GROUP BY crop_name, month(report_month)
),
gr AS (
  SELECT crop_name, coalesce(sum(CASE WHEN year = 2025 THEN yield_mt END), 0) AS th,
         sum(CASE WHEN year = 2024 THEN yield_mt END) AS la
  FROM mv GROUP BY crop_name
),
f AS (
  SELECT crop_name, coalesce(CASE WHEN la <> 0 THEN {{hq:{{cents:th}}|{{cents:la}}|4}} END,
                             CAST('1.05' AS DECIMAL(10,4))) AS factor
  FROM gr
)
SELECT p.crop_name, p.calendar_month, strftime(make_date(2000, p.calendar_month, 1), '%B') AS month_name,
       p.avg1 AS historical_avg_yield, p.sd1 AS yield_std_dev,
       CAST(round(p.avg1 * f.factor, 1) AS DECIMAL(16,1)) AS forecast_yield,
       CAST(round(p.avg1 * f.factor - CAST('1.96' AS DECIMAL(4,2)) * p.sd1, 1) AS DECIMAL(16,1)) AS ci_lower_95,
       CAST(round(p.avg1 * f.factor + CAST('1.96' AS DECIMAL(4,2)) * p.sd1, 1) AS DECIMAL(16,1)) AS ci_upper_95
FROM p LEFT JOIN f ON f.crop_name = p.crop_name
