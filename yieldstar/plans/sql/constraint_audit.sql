t AS (
  SELECT 'farm' AS table_name, 'key_null' AS rule, count(*) FILTER (WHERE farm_id IS NULL) AS violations FROM farm
  UNION ALL SELECT 'farm', 'key_repeat', count(*) - count(DISTINCT farm_id) - max(CASE WHEN farm_id IS NULL THEN 1 ELSE 0 END) FROM farm
  UNION ALL SELECT 'farm', 'code_repeat', count(*) - count(DISTINCT farm_code) - max(CASE WHEN farm_code IS NULL THEN 1 ELSE 0 END) FROM farm
  UNION ALL SELECT 'farm', 'width', count(*) FILTER (WHERE length(farm_code) > 10 OR length(farm_name) > 100 OR length(state) > 50) FROM farm
  UNION ALL SELECT 'crop', 'key_null', count(*) FILTER (WHERE crop_id IS NULL) FROM crop
  UNION ALL SELECT 'crop', 'key_repeat', count(*) - count(DISTINCT crop_id) - max(CASE WHEN crop_id IS NULL THEN 1 ELSE 0 END) FROM crop
  UNION ALL SELECT 'crop', 'code_repeat', count(*) - count(DISTINCT crop_code) - max(CASE WHEN crop_code IS NULL THEN 1 ELSE 0 END) FROM crop
  UNION ALL SELECT 'crop', 'width', count(*) FILTER (WHERE length(crop_code) > 10 OR length(crop_name) > 60) FROM crop
  UNION ALL SELECT 'input_type', 'key_null', count(*) FILTER (WHERE input_id IS NULL) FROM input_type
  UNION ALL SELECT 'input_type', 'key_repeat', count(*) - count(DISTINCT input_id) - max(CASE WHEN input_id IS NULL THEN 1 ELSE 0 END) FROM input_type
  UNION ALL SELECT 'input_type', 'code_repeat', count(*) - count(DISTINCT input_code) - max(CASE WHEN input_code IS NULL THEN 1 ELSE 0 END) FROM input_type
  UNION ALL SELECT 'input_type', 'width', count(*) FILTER (WHERE length(input_code) > 10 OR length(input_name) > 80) FROM input_type
  UNION ALL SELECT 'yield_report', 'key_null', count(*) FILTER (WHERE yield_id IS NULL) FROM yield_report
  UNION ALL SELECT 'yield_report', 'key_repeat', count(*) - count(DISTINCT yield_id) - max(CASE WHEN yield_id IS NULL THEN 1 ELSE 0 END) FROM yield_report
  UNION ALL SELECT 'yield_report', 'yield_null', count(*) FILTER (WHERE yield_mt IS NULL) FROM yield_report
  UNION ALL SELECT 'yield_report', 'period_type_invalid', count(*) FILTER (WHERE period_type IS NULL OR period_type NOT IN ('DAILY', 'WEEKLY', 'MONTHLY')) FROM yield_report
  UNION ALL SELECT 'yield_report', 'attainment_overflow', count(*) FILTER (WHERE target_yield_mt > 0 AND abs(yield_mt) * 100000 >= 9999995 * target_yield_mt) FROM yield_report
  UNION ALL SELECT 'yield_report', 'yield_per_ha_overflow', count(*) FILTER (WHERE area_harvested_ha > 0 AND abs(yield_mt) * 10000 >= 999999995 * area_harvested_ha) FROM yield_report
  UNION ALL SELECT 'yield_report', 'negative_yield', count(*) FILTER (WHERE yield_mt < 0) FROM yield_report
  UNION ALL SELECT 'input_usage', 'key_null', count(*) FILTER (WHERE input_usage_id IS NULL) FROM input_usage
  UNION ALL SELECT 'input_usage', 'key_repeat', count(*) - count(DISTINCT input_usage_id) - max(CASE WHEN input_usage_id IS NULL THEN 1 ELSE 0 END) FROM input_usage
  UNION ALL SELECT 'input_usage', 'utilisation_overflow', count(*) FILTER (WHERE planned_qty > 0 AND abs(actual_qty) * 100000 >= 9999995 * planned_qty) FROM input_usage
)
SELECT table_name, rule, CAST(violations AS BIGINT) AS violations FROM t
