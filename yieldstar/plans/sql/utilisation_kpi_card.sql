q AS (
  SELECT year, CAST(quarter AS INTEGER) AS quarter, count(*) AS rows_used,
         sum(actual_qty * unit_cost_ngn) AS a, sum(planned_qty * unit_cost_ngn) AS p
  FROM (SELECT fi.*, c.year, c.quarter FROM fact_inputs fi JOIN cal c ON c.date_id = fi.date_id) x
  WHERE planned_qty IS NOT NULL AND actual_qty IS NOT NULL AND unit_cost_ngn IS NOT NULL
  GROUP BY year, quarter
),
u AS (SELECT *, CAST(CASE WHEN p > 0 THEN {{hq:{{cents:a|4}} * 100|{{cents:p|4}}|1}} END AS DECIMAL(20,1)) AS util FROM q)
SELECT year, quarter, rows_used, util AS utilisation_pct, CAST(util - 100 AS DECIMAL(20,1)) AS points_off_plan FROM u
