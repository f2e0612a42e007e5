g AS (
  SELECT year, quarter_str, farm_name, crop_name, input_name, input_category, unit,
         sum(planned_qty) AS pl, sum(actual_qty) AS ac, sum(total_cost_ngn) AS co
  FROM ir GROUP BY year, quarter_str, farm_name, crop_name, input_name, input_category, unit
)
SELECT year, quarter_str, farm_name, crop_name, input_name, input_category, unit,
       CAST(pl AS DECIMAL(22,2)) AS total_planned, CAST(ac AS DECIMAL(22,2)) AS total_actual,
       CAST(CASE WHEN pl <> 0 THEN {{hq:{{cents:ac}} * 100|{{cents:pl}}|1}} END AS DECIMAL(20,1)) AS utilisation_pct,
       CAST(co AS DECIMAL(24,2)) AS total_cost_ngn
FROM g
