g AS (
  SELECT year, quarter_str, farm_name, state, crop_name, count(*) AS months_reported,
         sum(yield_mt) AS y, sum(target_yield_mt) AS t, sum(yield_per_ha) AS ph_s, count(yield_per_ha) AS ph_n,
         sum(rainfall_mm) AS r_s, count(rainfall_mm) AS r_n,
         max(CASE WHEN performance_flag = 'Below Target' THEN 1 ELSE 0 END) AS had,
         string_agg(DISTINCT performance_flag, ' / ' ORDER BY performance_flag) AS flags
  FROM mv GROUP BY year, quarter_str, farm_name, state, crop_name
)
SELECT year, quarter_str, farm_name, state, crop_name, months_reported,
       CAST(round(y, 0) AS DECIMAL(20,0)) AS total_yield_mt, CAST(round(t, 0) AS DECIMAL(20,0)) AS total_target_mt,
       CAST(CASE WHEN ph_n > 0 THEN {{hq:{{cents:ph_s|3}}|ph_n * 1000|2}} END AS DECIMAL(12,2)) AS avg_yield_per_ha,
       CAST(CASE WHEN t <> 0 THEN {{hq:{{cents:y}} * 100|{{cents:t}}|1}} END AS DECIMAL(20,1)) AS quarterly_attainment_pct,
       CAST(CASE WHEN r_n > 0 THEN {{hq:{{cents:r_s}}|r_n * 100|1}} END AS DECIMAL(10,1)) AS avg_rainfall_mm,
       CAST(had AS INTEGER) AS had_underperformance, flags AS status_flags
FROM g
