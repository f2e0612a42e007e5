c AS (
  SELECT 'farm' AS table_name, (SELECT count(*) FROM dfarm) AS rows_loaded,
         (SELECT count(*) FROM farm) - (SELECT count(*) FROM dfarm) AS rows_rejected
  UNION ALL SELECT 'crop', (SELECT count(*) FROM crop), 0
  UNION ALL SELECT 'input_type', (SELECT count(*) FROM input_type), 0
  UNION ALL SELECT 'calendar', (SELECT count(*) FROM cal), 0
  UNION ALL SELECT 'yield_fact', (SELECT count(*) FROM fact_yield),
                   (SELECT count(*) FROM yield_report) - (SELECT count(*) FROM fact_yield)
  UNION ALL SELECT 'input_fact', (SELECT count(*) FROM fact_inputs),
                   (SELECT count(*) FROM input_usage) - (SELECT count(*) FROM fact_inputs)
)
SELECT table_name, CAST(rows_loaded AS BIGINT) AS rows_loaded, CAST(rows_rejected AS BIGINT) AS rows_rejected FROM c
