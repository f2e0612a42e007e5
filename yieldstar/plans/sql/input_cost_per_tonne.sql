c AS (SELECT farm_code, crop_name, year, quarter_str, sum(total_cost_ngn) AS cost FROM ir
      GROUP BY farm_code, crop_name, year, quarter_str),
y AS (SELECT farm_code, crop_name, year, quarter_str, sum(yield_mt) AS yld FROM mv
      GROUP BY farm_code, crop_name, year, quarter_str),
j AS (SELECT coalesce(c.farm_code, y.farm_code) AS farm_code, coalesce(c.crop_name, y.crop_name) AS crop_name,
             coalesce(c.year, y.year) AS year, coalesce(c.quarter_str, y.quarter_str) AS quarter_str, cost, yld
      FROM c FULL OUTER JOIN y ON c.farm_code = y.farm_code AND c.crop_name = y.crop_name
                              AND c.year = y.year AND c.quarter_str = y.quarter_str)
SELECT farm_code, crop_name, year, quarter_str, CAST(cost AS DECIMAL(24,2)) AS input_cost_ngn,
       CAST(yld AS DECIMAL(22,2)) AS yield_mt,
       CAST(CASE WHEN yld > 0 AND cost IS NOT NULL THEN {{hq:{{cents:cost}}|{{cents:yld}}|2}} END AS DECIMAL(30,2)) AS cost_per_tonne
FROM j
