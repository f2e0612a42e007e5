-- prefix: _observations
k AS (SELECT obs_date, farm, crop, yield_mt, fertilizer_kg_ha, labour_mandays_ha, rainfall_mm,
             CAST(month(obs_date) AS DOUBLE) AS month
      FROM o WHERE yield_mt IS NOT NULL AND fertilizer_kg_ha IS NOT NULL AND labour_mandays_ha IS NOT NULL
                   AND rainfall_mm IS NOT NULL),
lv AS (SELECT DISTINCT crop AS level FROM k WHERE crop > (SELECT min(crop) FROM k)),
raw AS (
  SELECT obs_date, farm, crop, yield_mt, 'fertilizer_kg_ha' AS feature, fertilizer_kg_ha AS v FROM k
  UNION ALL SELECT obs_date, farm, crop, yield_mt, 'labour_mandays_ha', labour_mandays_ha FROM k
  UNION ALL SELECT obs_date, farm, crop, yield_mt, 'rainfall_mm', rainfall_mm FROM k
  UNION ALL SELECT obs_date, farm, crop, yield_mt, 'month', month FROM k
  UNION ALL SELECT k.obs_date, k.farm, k.crop, k.yield_mt, 'crop_' || lv.level,
                   CASE WHEN k.crop = lv.level THEN 1.0 ELSE 0.0 END FROM k CROSS JOIN lv
),
st AS (SELECT feature, avg(v) AS mu, stddev_pop(v) AS sd FROM raw GROUP BY feature)
SELECT r.obs_date, r.farm, r.crop, r.yield_mt, r.feature,
       CASE WHEN st.sd > 0 THEN (r.v - st.mu) / st.sd ELSE 0.0 END AS value
FROM raw r JOIN st ON st.feature = r.feature
