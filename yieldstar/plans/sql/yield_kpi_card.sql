q AS (
  SELECT year, CAST(quarter(report_month) AS INTEGER) AS quarter, sum(yield_mt) AS y, sum(target_yield_mt) AS t,
         count(DISTINCT farm_code) AS farms_reporting
  FROM mv GROUP BY year, quarter(report_month)
)
SELECT q.year, q.quarter, CAST(q.y AS DECIMAL(22,2)) AS total_yield_mt, CAST(q.t AS DECIMAL(22,2)) AS total_target_mt,
       CAST(CASE WHEN q.t <> 0 THEN {{hq:{{cents:q.y}} * 100|{{cents:q.t}}|1}} END AS DECIMAL(20,1)) AS attainment_pct,
       CAST(CASE WHEN p.y <> 0 THEN {{hq:({{cents:q.y}} - {{cents:p.y}}) * 100|{{cents:p.y}}|1}} END AS DECIMAL(20,1)) AS change_pct,
       CAST(q.farms_reporting AS BIGINT) AS farms_reporting
FROM q LEFT JOIN q p ON p.year * 4 + p.quarter = q.year * 4 + q.quarter - 1
