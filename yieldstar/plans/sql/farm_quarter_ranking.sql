g AS (
  SELECT year, quarter_str, farm_name, crop_name, sum(yield_mt) AS y, sum(target_yield_mt) AS t
  FROM mv GROUP BY year, quarter_str, farm_name, crop_name
),
a AS (
  SELECT *, CAST(CASE WHEN t <> 0 THEN {{hq:{{cents:y}} * 100|{{cents:t}}|1}} END AS DECIMAL(20,1)) AS att,
         CAST(round(y, 0) AS DECIMAL(20,0)) AS tot
  FROM g
)
SELECT year, quarter_str,
       CAST(rank() OVER (PARTITION BY year, quarter_str ORDER BY att DESC NULLS FIRST) AS INTEGER) AS rank_position,
       farm_name, crop_name, att AS attainment_pct, tot AS total_yield_mt,
       CAST(att AS DOUBLE) - avg(CAST(att AS DOUBLE)) OVER (PARTITION BY year, quarter_str) AS vs_group_avg
FROM a
