t AS (SELECT crop_name, CAST(date_trunc('month', report_month) AS DATE) AS month, CAST(sum(yield_mt) AS DOUBLE) AS v
      FROM mv GROUP BY crop_name, date_trunc('month', report_month)),
s AS (SELECT *, row_number() OVER (PARTITION BY crop_name ORDER BY month DESC) AS rn FROM t),
l AS (SELECT crop_name, 6 - rn AS x, v, month FROM s WHERE rn <= 6),
f AS (SELECT crop_name, max(month) AS last_month, regr_slope(v, x) AS b, regr_intercept(v, x) AS a
      FROM l GROUP BY crop_name HAVING count(*) = 6),
r AS (SELECT f.crop_name, sqrt(avg(power(l.v - (f.a + f.b * l.x), 2))) AS sd
      FROM f JOIN l ON l.crop_name = f.crop_name GROUP BY f.crop_name),
p AS (SELECT f.crop_name, CAST(st.step AS INTEGER) AS step,
             CAST(f.last_month + to_months(CAST(st.step AS INTEGER)) AS DATE) AS month,
             f.a + f.b * (5 + st.step) AS point, 1.96 * r.sd AS half
      FROM f JOIN r ON r.crop_name = f.crop_name CROSS JOIN range(1, 4) st(step))
SELECT crop_name, step, month, round(point, 1) AS forecast_mt, round(point - half, 1) AS ci_lower,
       round(point + half, 1) AS ci_upper
FROM p
