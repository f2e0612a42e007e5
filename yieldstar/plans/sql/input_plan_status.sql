g AS (
  SELECT year, quarter_str, input_category AS category, sum(actual_qty) AS a, sum(planned_qty) AS p
  FROM (SELECT fi.*, c.year, c.quarter_str, it.category AS input_category
        FROM fact_inputs fi JOIN cal c ON c.date_id = fi.date_id JOIN input_type it ON it.input_id = fi.input_id) x
  WHERE planned_qty IS NOT NULL AND actual_qty IS NOT NULL GROUP BY year, quarter_str, input_category
),
u AS (SELECT year, quarter_str, category,
             CAST(CASE WHEN p > 0 THEN {{hq:{{cents:a}} * 100|{{cents:p}}|1}} END AS DECIMAL(20,1)) AS utilisation_pct FROM g),
s AS (SELECT *, CAST(100 - utilisation_pct AS DECIMAL(20,1)) AS shortfall_pts FROM u)
SELECT year, quarter_str, category, utilisation_pct, shortfall_pts,
       coalesce(shortfall_pts = max(shortfall_pts) OVER (PARTITION BY year, quarter_str), false) AS largest_shortfall,
       CASE WHEN utilisation_pct < 80 THEN 'below 80' WHEN utilisation_pct < 90 THEN '80-90'
            WHEN utilisation_pct <= 100 THEN '90-100' WHEN utilisation_pct IS NOT NULL THEN 'over 100' END AS band
FROM s
