-- prefix: _observations
l AS (
  SELECT farm, crop, obs_date, yield_mt,
         lag(yield_mt) OVER (PARTITION BY farm, crop ORDER BY obs_date, yield_mt ASC NULLS LAST) AS prev_yield_mt
  FROM o
)
SELECT farm, crop, obs_date, yield_mt, prev_yield_mt, yield_mt - prev_yield_mt AS diff
FROM l WHERE yield_mt IS NOT NULL AND prev_yield_mt IS NOT NULL
