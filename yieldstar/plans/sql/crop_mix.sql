g AS (SELECT year, quarter_str, crop_name, sum(yield_mt) AS y FROM mv GROUP BY year, quarter_str, crop_name)
SELECT year, quarter_str, crop_name, CAST(y AS DECIMAL(22,2)) AS crop_yield_mt,
       CASE WHEN sum(y) OVER (PARTITION BY year, quarter_str) <> 0
            THEN CAST(y AS DOUBLE) * 100 / CAST(sum(y) OVER (PARTITION BY year, quarter_str) AS DOUBLE) END AS share_pct
FROM g
