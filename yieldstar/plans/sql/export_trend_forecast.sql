-- prefix: _observations
s AS (SELECT farm, crop, obs_date, yield_mt,
             row_number() OVER (PARTITION BY farm, crop ORDER BY obs_date DESC, yield_mt DESC) AS rn
      FROM o WHERE yield_mt IS NOT NULL),
l AS (SELECT farm, crop, 6 - rn AS x, yield_mt AS v, obs_date FROM s WHERE rn <= 6),
f AS (SELECT farm, crop, max(obs_date) AS last_date, regr_slope(v, x) AS b, regr_intercept(v, x) AS a
      FROM l GROUP BY farm, crop HAVING count(*) = 6),
r AS (SELECT f.farm, f.crop, sqrt(avg(power(l.v - (f.a + f.b * l.x), 2))) AS sd
      FROM f JOIN l ON l.farm = f.farm AND l.crop = f.crop GROUP BY f.farm, f.crop),
p AS (SELECT f.farm, f.crop, CAST(st.step AS INTEGER) AS step,
             CAST(date_trunc('month', f.last_date) + to_months(CAST(st.step AS INTEGER)) AS DATE) AS month,
             f.a + f.b * (5 + st.step) AS point, 1.96 * r.sd AS half
      FROM f JOIN r ON r.farm = f.farm AND r.crop = f.crop CROSS JOIN range(1, 7) st(step))
SELECT farm, crop, strftime(month, '%b %Y') AS "Month", {{even:point|1}} AS "Forecast_MT",
       {{even:point - half|1}} AS "CI_Lower", {{even:point + half|1}} AS "CI_Upper"
FROM p
