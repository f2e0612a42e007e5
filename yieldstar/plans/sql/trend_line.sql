-- prefix: _observations
b AS (SELECT fertilizer_kg_ha AS x, yield_mt AS y FROM o WHERE fertilizer_kg_ha IS NOT NULL AND yield_mt IS NOT NULL),
f AS (SELECT regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept, min(x) AS x_min, max(x) AS x_max
      FROM b HAVING count(*) >= 3 AND var_pop(x) > 0)
SELECT CAST(p.point AS INTEGER) AS point, f.x_min + p.point * (f.x_max - f.x_min) / 99 AS x,
       f.intercept + f.slope * (f.x_min + p.point * (f.x_max - f.x_min) / 99) AS y
FROM f CROSS JOIN range(0, 100) p(point)
