-- prefix: _observations
g AS (
  SELECT CAST(year(obs_date) AS INTEGER) AS year, crop, coalesce(sum(yield_mt), 0.0) AS total_yield_mt,
         avg(attainment_pct) AS avg_attainment_pct
  FROM o GROUP BY 1, 2
)
SELECT * FROM g
