-- prefix: _observations
g AS (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, CAST(quarter(obs_date) AS INTEGER) AS quarter, farm, crop,
         coalesce(CAST(sum(CAST(yield_mt AS DECIMAL(28,10))) AS DOUBLE), 0.0) AS y,
         CAST(sum(CAST(yield_per_ha AS DECIMAL(28,10))) AS DOUBLE) / nullif(count(yield_per_ha), 0) AS h,
         CAST(sum(CAST(attainment_pct AS DECIMAL(28,10))) AS DOUBLE) / nullif(count(attainment_pct), 0) AS a,
         avg(fertilizer_kg_ha) AS avg_fertilizer_kg_ha, avg(rainfall_mm) AS avg_rainfall_mm
  FROM o GROUP BY 1, 2, 3, 4
)
SELECT year, quarter, farm, crop, {{even:y|0}} AS total_yield_mt, {{even:h|2}} AS avg_yield_per_ha,
       {{even:a|1}} AS avg_attainment_pct, avg_fertilizer_kg_ha, avg_rainfall_mm
FROM g
