g AS (
  SELECT crop_name, CAST(month(report_month) AS INTEGER) AS calendar_month, count(*) AS reports,
         sum(yield_mt) AS s, count(yield_mt) AS n, stddev_samp(CAST(yield_mt AS DOUBLE)) AS sd
  FROM mv GROUP BY crop_name, month(report_month)
)
SELECT crop_name, calendar_month, reports,
       CAST({{hq:{{cents:s}}|n * 100|1}} AS DECIMAL(14,1)) AS mean_yield_mt,
       CAST(round(sd, 1) AS DECIMAL(14,1)) AS std_yield_mt
FROM g
