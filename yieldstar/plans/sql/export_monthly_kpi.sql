-- prefix: _observations
g AS (
  SELECT obs_date AS date, farm, crop, coalesce(sum(yield_mt), 0.0) AS yield_mt, avg(yield_per_ha) AS yield_per_ha,
         avg(attainment_pct) AS attainment_pct, avg(fertilizer_kg_ha) AS fertilizer_kg_ha,
         avg(labour_mandays_ha) AS labour_mandays_ha, avg(rainfall_mm) AS rainfall_mm
  FROM o GROUP BY 1, 2, 3
)
SELECT * FROM g
