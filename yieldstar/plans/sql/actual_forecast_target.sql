t AS (SELECT CAST(date_trunc('month', report_month) AS DATE) AS month, CAST(sum(yield_mt) AS DOUBLE) AS v,
             CAST(sum(target_yield_mt) AS DOUBLE) AS tg
      FROM mv GROUP BY date_trunc('month', report_month)),
s AS (SELECT *, row_number() OVER (ORDER BY month DESC) AS rn FROM t),
l AS (SELECT 6 - rn AS x, v, month FROM s WHERE rn <= 6),
f AS (SELECT max(month) AS last_month, regr_slope(v, x) AS b, regr_intercept(v, x) AS a FROM l HAVING count(*) = 6),
r AS (SELECT sqrt(avg(power(l.v - (f.a + f.b * l.x), 2))) AS sd FROM f, l),
p AS (SELECT CAST(f.last_month + to_months(CAST(st.step AS INTEGER)) AS DATE) AS month,
             f.a + f.b * (5 + st.step) AS point, 1.96 * r.sd AS half
      FROM f, r, range(1, 4) st(step))
SELECT month, v AS actual_mt, tg AS target_mt, v AS forecast_mt, CAST(NULL AS DOUBLE) AS ci_lower,
       CAST(NULL AS DOUBLE) AS ci_upper FROM t
UNION ALL
SELECT month, NULL, NULL, round(point, 1), round(point - half, 1), round(point + half, 1) FROM p
