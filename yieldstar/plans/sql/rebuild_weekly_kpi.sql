wf AS (
  SELECT f.yield_mt, f.target_yield_mt, c.full_date AS d, df.farm_name, cr.crop_name
  FROM fact_yield f JOIN cal c ON c.date_id = f.date_id JOIN dfarm df ON df.farm_id = f.farm_id
       JOIN crop cr ON cr.crop_id = f.crop_id
  WHERE f.period_type = 'WEEKLY'
),
g AS (SELECT CAST(date_trunc('week', d) AS DATE) AS week_start_date, farm_name, crop_name,
             sum(yield_mt) AS y, sum(target_yield_mt) AS t FROM wf GROUP BY 1, 2, 3)
SELECT week_start_date, farm_name, crop_name, CAST(y AS DECIMAL(10,2)) AS week_yield_mt,
       CAST(t AS DECIMAL(10,2)) AS week_target_mt,
       CAST(CASE WHEN t <> 0 THEN {{hq:{{cents:y}} * 100|{{cents:t}}|1}} END AS DECIMAL(6,2)) AS attainment_pct,
       CASE WHEN (t > 0 AND y * 100 >= 95 * t) OR (t < 0 AND y * 100 <= 95 * t) THEN 'On Track'
            WHEN (t > 0 AND y * 100 >= 80 * t) OR (t < 0 AND y * 100 <= 80 * t) THEN 'At Risk'
            ELSE 'Below Target' END AS performance_flag,
       TIMESTAMP '2025-12-31 00:00:00' AS refreshed_at
FROM g
