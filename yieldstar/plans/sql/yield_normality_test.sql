-- prefix: _observations
l AS (SELECT farm, crop, yield_mt,
             lag(yield_mt) OVER (PARTITION BY farm, crop ORDER BY obs_date, yield_mt ASC NULLS LAST) AS prev
      FROM o),
d AS (SELECT farm, crop, yield_mt - prev AS x FROM l WHERE yield_mt IS NOT NULL AND prev IS NOT NULL),
m AS (SELECT farm, crop, avg(x) AS mu FROM d GROUP BY farm, crop),
c AS (SELECT d.farm, d.crop, count(*) AS n, avg(power(d.x - m.mu, 2)) AS m2, avg(power(d.x - m.mu, 3)) AS m3,
             avg(power(d.x - m.mu, 4)) AS m4
      FROM d JOIN m ON m.farm = d.farm AND m.crop = d.crop GROUP BY d.farm, d.crop),
z AS (
  SELECT farm, crop, n, m2, m3 / power(m2, 1.5) AS g1, m4 / power(m2, 2) AS b2, CAST(n AS DOUBLE) AS nd FROM c
),
z1 AS (
  SELECT *, g1 * sqrt((nd + 1) * (nd + 3) / (6.0 * (nd - 2))) AS y,
         3.0 * (nd * nd + 27 * nd - 70) * (nd + 1) * (nd + 3) / ((nd - 2) * (nd + 5) * (nd + 7) * (nd + 9)) AS beta2,
         (b2 - 3.0 * (nd - 1) / (nd + 1)) / sqrt(24.0 * nd * (nd - 2) * (nd - 3) / ((nd + 1) * (nd + 1) * (nd + 3) * (nd + 5))) AS xk,
         6.0 * (nd * nd - 5 * nd + 2) / ((nd + 7) * (nd + 9)) * sqrt(6.0 * (nd + 3) * (nd + 5) / (nd * (nd - 2) * (nd - 3))) AS sb1
  FROM z WHERE n >= 8 AND m2 > 0
),
z2 AS (
  SELECT *, sqrt(2 * (beta2 - 1)) - 1 AS w2, 6.0 + 8.0 / sb1 * (2.0 / sb1 + sqrt(1 + 4.0 / (sb1 * sb1))) AS aa FROM z1
),
z3 AS (
  SELECT *, 1 / sqrt(ln(sqrt(w2))) AS delta, sqrt(2 / (w2 - 1)) AS alpha,
         (1 - 2.0 / aa) / (1 + xk * sqrt(2 / (aa - 4.0))) AS ratio FROM z2
),
k AS (
  SELECT farm, crop,
         power(delta * ln(y / alpha + sqrt(power(y / alpha, 2) + 1)), 2)
         + power(((1 - 2 / (9.0 * aa)) - sign(ratio) * power(abs(ratio), 1.0 / 3)) / sqrt(2 / (9.0 * aa)), 2) AS k2
  FROM z3
)
SELECT z.farm, z.crop, z.n, k.k2, exp(-k.k2 / 2) AS p_value
FROM z LEFT JOIN k ON k.farm = z.farm AND k.crop = z.crop
