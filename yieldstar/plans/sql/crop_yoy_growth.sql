g AS (
  SELECT crop_name, coalesce(sum(CASE WHEN year = 2025 THEN yield_mt END), 0) AS th,
         coalesce(sum(CASE WHEN year = 2024 THEN yield_mt END), 0) AS la
  FROM mv GROUP BY crop_name
)
SELECT crop_name, CAST(th AS DECIMAL(22,2)) AS yield_this_year, CAST(la AS DECIMAL(22,2)) AS yield_last_year,
       CAST(CASE WHEN la <> 0 THEN {{hq:{{cents:th}}|{{cents:la}}|4}} END AS DECIMAL(20,4)) AS growth_factor
FROM g
