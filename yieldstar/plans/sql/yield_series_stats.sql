-- prefix: _observations
g AS (
  SELECT farm, crop, count(yield_mt) AS n, avg(yield_mt) AS mean_yield_mt, stddev_samp(yield_mt) AS std_yield_mt,
         min(yield_mt) AS min_yield_mt, max(yield_mt) AS max_yield_mt,
         min(obs_date) FILTER (WHERE yield_mt IS NOT NULL) AS first_date,
         max(obs_date) FILTER (WHERE yield_mt IS NOT NULL) AS last_date
  FROM o GROUP BY farm, crop
)
SELECT * FROM g
