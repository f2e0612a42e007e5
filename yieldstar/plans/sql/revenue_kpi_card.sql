pr AS (SELECT DISTINCT crop_id, price_year, price_ngn_per_mt FROM crop_price),
j AS (SELECT m.year, quarter(m.report_month) AS quarter, m.yield_mt, pr.price_ngn_per_mt
      FROM mv m LEFT JOIN pr ON pr.crop_id = m.crop_id AND pr.price_year = m.year),
q AS (
  SELECT year, CAST(quarter AS INTEGER) AS quarter, coalesce(sum(yield_mt * price_ngn_per_mt), 0) AS r,
         count(*) FILTER (WHERE price_ngn_per_mt IS NULL) AS unpriced_rows
  FROM j GROUP BY year, quarter
)
SELECT q.year, q.quarter, CAST({{hq:{{cents:q.r|4}}|10000000000|2}} AS DECIMAL(24,2)) AS revenue_ngn_m,
       CAST(CASE WHEN p.r <> 0 THEN {{hq:({{cents:q.r|4}} - {{cents:p.r|4}}) * 100|{{cents:p.r|4}}|1}} END AS DECIMAL(20,1)) AS change_pct,
       CAST(q.unpriced_rows AS BIGINT) AS unpriced_rows
FROM q LEFT JOIN q p ON p.year * 4 + p.quarter = q.year * 4 + q.quarter - 1
