-- prefix: _observations
bands AS (
  SELECT * FROM (VALUES (1, '<60mm', 0, 60), (2, '60-90', 60, 90), (3, '90-120', 90, 120),
                        (4, '120-160', 120, 160), (5, '160-200', 160, 200), (6, '200+', 200, 350))
         t(band_order, rainfall_band, lo, hi)
),
s AS (
  SELECT b.band_order, avg(o.yield_mt) AS m, stddev_samp(o.yield_mt) AS sd, count(o.yield_mt) AS n
  FROM bands b JOIN o ON o.rainfall_mm > b.lo AND o.rainfall_mm <= b.hi
  GROUP BY b.band_order
)
SELECT b.band_order, b.rainfall_band, {{even:s.m|1}} AS mean_yield_mt, {{even:s.sd|1}} AS std_yield_mt,
       CAST(coalesce(s.n, 0) AS BIGINT) AS rows
FROM bands b LEFT JOIN s ON s.band_order = b.band_order
