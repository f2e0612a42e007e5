-- prefix: _observations
b AS (SELECT fertilizer_kg_ha AS x, yield_mt AS y FROM o WHERE fertilizer_kg_ha IS NOT NULL AND yield_mt IS NOT NULL),
m AS (SELECT count(*) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy FROM b),
r AS (SELECT n, CASE WHEN n >= 2 AND sxx > 0 AND syy > 0 THEN sxy / sqrt(sxx * syy) END AS r FROM m),
p AS (
  SELECT n, r,
         CASE WHEN r IS NOT NULL AND n >= 3 THEN
              CASE WHEN 1 - r * r <= 0 THEN 0.0 ELSE {{tp:r * sqrt((n - 2) / (1 - r * r))|n - 2}} END END AS p_value
  FROM r
)
SELECT CAST(n AS BIGINT) AS n, r, p_value,
       CASE WHEN p_value IS NOT NULL THEN p_value < 0.05 END AS significant,
       CASE WHEN p_value IS NOT NULL THEN r > 0 END AS positive
FROM p
