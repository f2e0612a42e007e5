-- prefix: _observations
p AS (
  SELECT count(*) AS row_count, min(obs_date) AS first_date, max(obs_date) AS last_date,
         count(DISTINCT farm) AS farms, string_agg(DISTINCT crop, ', ' ORDER BY crop) AS crops,
         sum(yield_mt) AS total_yield_mt,
         count(*) FILTER (WHERE obs_date IS NULL) + count(*) FILTER (WHERE farm IS NULL)
         + count(*) FILTER (WHERE crop IS NULL) + count(*) FILTER (WHERE yield_mt IS NULL)
         + count(*) FILTER (WHERE fertilizer_kg_ha IS NULL) + count(*) FILTER (WHERE labour_mandays_ha IS NULL)
         + count(*) FILTER (WHERE rainfall_mm IS NULL) + count(*) FILTER (WHERE area_planted_ha IS NULL)
         + count(*) FILTER (WHERE target_yield_mt IS NULL) AS missing_cells
  FROM obs
)
SELECT row_count, first_date, last_date, farms, crops, total_yield_mt, CAST(missing_cells AS BIGINT) AS missing_cells FROM p
