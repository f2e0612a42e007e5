wf AS (
  SELECT f.yield_mt, f.target_yield_mt, c.full_date AS d, df.farm_name, cr.crop_name
  FROM fact_yield f JOIN cal c ON c.date_id = f.date_id JOIN dfarm df ON df.farm_id = f.farm_id
       JOIN crop cr ON cr.crop_id = f.crop_id
  WHERE f.period_type = 'WEEKLY' AND c.full_date >= DATE '2025-12-17'
),
g AS (SELECT CAST(date_trunc('week', d) AS DATE) AS week_start_date, farm_name, crop_name,
             sum(yield_mt) AS y, sum(target_yield_mt) AS t FROM wf GROUP BY 1, 2, 3),
fresh AS (
  SELECT week_start_date, farm_name, crop_name, CAST(y AS DECIMAL(10,2)) AS week_yield_mt,
         CAST(t AS DECIMAL(10,2)) AS week_target_mt,
         CAST(CASE WHEN t <> 0 THEN {{hq:{{cents:y}} * 100|{{cents:t}}|1}} END AS DECIMAL(6,2)) AS attainment_pct,
         CASE WHEN (t > 0 AND y * 100 >= 95 * t) OR (t < 0 AND y * 100 <= 95 * t) THEN 'On Track'
              WHEN (t > 0 AND y * 100 >= 80 * t) OR (t < 0 AND y * 100 <= 80 * t) THEN 'At Risk'
              ELSE 'Below Target' END AS performance_flag,
         TIMESTAMP '2025-12-31 00:00:00' AS refreshed_at
  FROM g
),
cur AS (SELECT summary_id, week_start_date, farm_name, crop_name, week_yield_mt, week_target_mt, attainment_pct,
               performance_flag, refreshed_at AT TIME ZONE 'UTC' AS refreshed_at FROM weekly_kpi_summary),
kept AS (
  SELECT c.summary_id, c.week_start_date, c.farm_name, c.crop_name,
         CASE WHEN f.farm_name IS NOT NULL THEN f.week_yield_mt ELSE c.week_yield_mt END AS week_yield_mt,
         CASE WHEN f.farm_name IS NOT NULL THEN f.week_target_mt ELSE c.week_target_mt END AS week_target_mt,
         CASE WHEN f.farm_name IS NOT NULL THEN f.attainment_pct ELSE c.attainment_pct END AS attainment_pct,
         CASE WHEN f.farm_name IS NOT NULL THEN f.performance_flag ELSE c.performance_flag END AS performance_flag,
         CASE WHEN f.farm_name IS NOT NULL THEN f.refreshed_at ELSE c.refreshed_at END AS refreshed_at
  FROM cur c LEFT JOIN fresh f ON f.week_start_date IS NOT DISTINCT FROM c.week_start_date
       AND f.farm_name IS NOT DISTINCT FROM c.farm_name AND f.crop_name IS NOT DISTINCT FROM c.crop_name
),
added AS (
  SELECT (SELECT coalesce(max(summary_id), 0) FROM cur)
         + row_number() OVER (ORDER BY f.week_start_date NULLS FIRST, f.farm_name NULLS FIRST, f.crop_name NULLS FIRST) AS summary_id,
         f.*
  FROM fresh f
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE f.week_start_date IS NOT DISTINCT FROM c.week_start_date
                    AND f.farm_name IS NOT DISTINCT FROM c.farm_name AND f.crop_name IS NOT DISTINCT FROM c.crop_name)
)
SELECT * FROM kept
UNION ALL
SELECT CAST(summary_id AS BIGINT), week_start_date, farm_name, crop_name, week_yield_mt, week_target_mt,
       attainment_pct, performance_flag, refreshed_at FROM added
