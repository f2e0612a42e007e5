lq AS (SELECT max(year * 10 + quarter(report_month)) AS k FROM mv),
qr AS (SELECT m.* FROM mv m, lq WHERE m.year * 10 + quarter(m.report_month) = lq.k),
g AS (SELECT farm_name, crop_name, sum(yield_mt) AS y, sum(target_yield_mt) AS t FROM qr GROUP BY farm_name, crop_name),
qe AS (SELECT make_date(CAST(k // 10 AS INTEGER), CAST((k % 10) * 3 - 2 AS INTEGER), 1) + INTERVAL 3 MONTH AS q_end FROM lq),
h AS (SELECT m.farm_name, m.crop_name, CAST(date_trunc('month', m.report_month) AS DATE) AS month, CAST(sum(m.yield_mt) AS DOUBLE) AS v
      FROM mv m, qe WHERE m.report_month < qe.q_end GROUP BY 1, 2, 3),
s AS (SELECT *, row_number() OVER (PARTITION BY farm_name, crop_name ORDER BY month DESC) AS rn FROM h),
f AS (SELECT farm_name, crop_name, regr_slope(v, 6 - rn) AS b, regr_intercept(v, 6 - rn) AS a
      FROM s WHERE rn <= 6 GROUP BY farm_name, crop_name HAVING count(*) = 6),
a AS (SELECT g.*, CAST(CASE WHEN t <> 0 THEN {{hq:{{cents:y}} * 100|{{cents:t}}|1}} END AS DECIMAL(20,1)) AS att FROM g)
SELECT a.farm_name, a.crop_name, CAST(round(a.y, 0) AS DECIMAL(20,0)) AS total_yield_mt, a.att AS attainment_pct,
       CASE WHEN a.att >= 95 THEN 'On Track' WHEN a.att >= 80 THEN 'At Risk' ELSE 'Below Target' END AS status,
       CASE WHEN a.y > 0 AND f.a IS NOT NULL THEN round(((3 * f.a + 21 * f.b) / CAST(a.y AS DOUBLE) - 1) * 100, 1) END
         AS next_quarter_change_pct
FROM a LEFT JOIN f ON f.farm_name = a.farm_name AND f.crop_name = a.crop_name
