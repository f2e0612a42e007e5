n AS (
  SELECT yield_id, yield_mt, target_yield_mt, area_harvested_ha, area_planted_ha,
         CASE WHEN target_yield_mt > 0 THEN {{hq:{{cents:yield_mt}} * 100|{{cents:target_yield_mt}}|13}} END AS ratio,
         CASE WHEN area_harvested_ha > 0 THEN {{hq:{{cents:yield_mt}}|{{cents:area_harvested_ha}}|11}} END AS per_ha
  FROM fact_yield
)
SELECT yield_id, yield_mt, target_yield_mt,
       CAST(CASE WHEN target_yield_mt > 0 THEN {{hq:{{cents:yield_mt}} * 100|{{cents:target_yield_mt}}|1}} END AS DECIMAL(20,1)) AS attainment_half_up,
       {{even:CAST(ratio AS DOUBLE)|1}} AS attainment_half_even,
       CAST(per_ha AS DOUBLE) AS yield_per_ha,
       CAST(coalesce(target_yield_mt, 0) AS DECIMAL(10,2)) AS target_or_zero,
       CAST(trunc(yield_mt) AS BIGINT) AS yield_whole_mt,
       abs(yield_mt) AS abs_yield_mt,
       sqrt(CAST(area_planted_ha AS DOUBLE)) AS sqrt_planted_ha
FROM n
