-- NaN marks a missing value.  It is found through its text form: DuckDB's
-- Parquet statistics exclude NaN, and isnan() can be folded away from them.
WITH
obs AS (
  SELECT obs_date, farm, crop,
         CASE WHEN CAST(yield_mt AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE yield_mt END AS yield_mt,
         CASE WHEN CAST(fertilizer_kg_ha AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE fertilizer_kg_ha END AS fertilizer_kg_ha,
         CASE WHEN CAST(labour_mandays_ha AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE labour_mandays_ha END AS labour_mandays_ha,
         CASE WHEN CAST(rainfall_mm AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE rainfall_mm END AS rainfall_mm,
         area_planted_ha,
         CASE WHEN CAST(target_yield_mt AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE target_yield_mt END AS target_yield_mt
  FROM field_observation
),
o AS (
  SELECT *,
         CASE WHEN target_yield_mt <> 0 THEN {{even:yield_mt / target_yield_mt * 100|1}} END AS attainment_pct,
         CASE WHEN area_planted_ha <> 0 THEN {{even:yield_mt / area_planted_ha|2}} END AS yield_per_ha
  FROM obs
),
