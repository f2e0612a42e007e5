-- prefix: _observations
b AS (SELECT fertilizer_kg_ha AS x, yield_mt AS y FROM o WHERE fertilizer_kg_ha IS NOT NULL AND yield_mt IS NOT NULL),
m AS (SELECT count(*) AS n, regr_sxy(y, x) AS sxy, regr_sxx(y, x) AS sxx, regr_syy(y, x) AS syy,
             regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM b),
k AS (SELECT *, coalesce(n >= 3 AND sxx > 0, false) AS ok FROM m),
r AS (SELECT *, CASE WHEN ok THEN CASE WHEN syy > 0 THEN sxy / sqrt(sxx * syy) ELSE 0.0 END END AS r FROM k)
SELECT CAST(n AS BIGINT) AS n, CASE WHEN ok THEN slope END AS slope, CASE WHEN ok THEN intercept END AS intercept, r,
       CASE WHEN r IS NOT NULL THEN
            CASE WHEN 1 - r * r <= 0 THEN 0.0 ELSE {{tp:r * sqrt((n - 2) / (1 - r * r))|n - 2}} END END AS p_value,
       CASE WHEN ok THEN sqrt(greatest(syy - sxy * sxy / sxx, 0) / (n - 2)) / sqrt(sxx) END AS slope_stderr
FROM r
