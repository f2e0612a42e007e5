o AS (
  SELECT 'yield_report' AS table_name, 'farm_id' AS key_column, CAST(farm_id AS BIGINT) AS key_value, count(*) AS rows
  FROM yield_report WHERE farm_id IS NOT NULL AND farm_id NOT IN (SELECT farm_id FROM farm) GROUP BY farm_id
  UNION ALL
  SELECT 'yield_report', 'crop_id', CAST(crop_id AS BIGINT), count(*)
  FROM yield_report WHERE crop_id IS NOT NULL AND crop_id NOT IN (SELECT crop_id FROM crop) GROUP BY crop_id
  UNION ALL
  SELECT 'yield_report', 'date_id', CAST(date_id AS BIGINT), count(*)
  FROM yield_report WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM cal) GROUP BY date_id
  UNION ALL
  SELECT 'input_usage', 'farm_id', CAST(farm_id AS BIGINT), count(*)
  FROM input_usage WHERE farm_id IS NOT NULL AND farm_id NOT IN (SELECT farm_id FROM farm) GROUP BY farm_id
  UNION ALL
  SELECT 'input_usage', 'crop_id', CAST(crop_id AS BIGINT), count(*)
  FROM input_usage WHERE crop_id IS NOT NULL AND crop_id NOT IN (SELECT crop_id FROM crop) GROUP BY crop_id
  UNION ALL
  SELECT 'input_usage', 'input_id', CAST(input_id AS BIGINT), count(*)
  FROM input_usage WHERE input_id IS NOT NULL AND input_id NOT IN (SELECT input_id FROM input_type) GROUP BY input_id
  UNION ALL
  SELECT 'input_usage', 'date_id', CAST(date_id AS BIGINT), count(*)
  FROM input_usage WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM cal) GROUP BY date_id
)
SELECT * FROM o
