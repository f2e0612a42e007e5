WITH
cal AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
         'Q' || CAST(quarter(d) AS VARCHAR) || ' ' || CAST(year(d) AS VARCHAR) AS quarter_str
  FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)
),
dfarm AS (
  SELECT farm_id, farm_code, farm_name, state, region, area_ha, gis_lat, gis_lng, established_yr,
         coalesce(is_active, true) AS is_active,
         coalesce(created_at AT TIME ZONE 'UTC', TIMESTAMP '2025-12-31 00:00:00') AS created_at
  FROM farm
  WHERE coalesce(length(farm_code) <= 10, true) AND coalesce(length(farm_name) <= 100, true)
    AND coalesce(length(state) <= 50, true)
),
yv AS (
  SELECT *, row_number() OVER (PARTITION BY yield_id
                               ORDER BY coalesce(updated_at, created_at) DESC, yield_mt DESC NULLS LAST,
                                        (yield_id IS NOT NULL)::INT + (date_id IS NOT NULL)::INT + (farm_id IS NOT NULL)::INT
                                        + (crop_id IS NOT NULL)::INT + (period_type IS NOT NULL)::INT
                                        + (area_planted_ha IS NOT NULL)::INT + (area_harvested_ha IS NOT NULL)::INT
                                        + (yield_mt IS NOT NULL)::INT + (target_yield_mt IS NOT NULL)::INT
                                        + (rainfall_mm IS NOT NULL)::INT + (avg_temp_c IS NOT NULL)::INT
                                        + (data_source IS NOT NULL)::INT + (is_verified IS NOT NULL)::INT
                                        + (notes IS NOT NULL)::INT + (created_at IS NOT NULL)::INT
                                        + (updated_at IS NOT NULL)::INT DESC,
                                        date_id DESC NULLS LAST, farm_id DESC NULLS LAST, crop_id DESC NULLS LAST,
                                        period_type DESC NULLS LAST, area_planted_ha DESC NULLS LAST,
                                        area_harvested_ha DESC NULLS LAST, yield_mt DESC NULLS LAST,
                                        target_yield_mt DESC NULLS LAST, rainfall_mm DESC NULLS LAST,
                                        avg_temp_c DESC NULLS LAST, data_source DESC NULLS LAST,
                                        is_verified DESC NULLS LAST, notes DESC NULLS LAST,
                                        created_at DESC NULLS LAST, updated_at DESC NULLS LAST) AS rn
  FROM yield_report
),
fy0 AS (
  SELECT *, {{cents:yield_mt}} AS y_c, {{cents:area_harvested_ha}} AS h_c, {{cents:target_yield_mt}} AS t_c
  FROM yv WHERE rn = 1
),
fy1 AS (
  SELECT *,
    CASE WHEN area_harvested_ha > 0 THEN {{hq:y_c|h_c|3}} END AS per_ha_d,
    CASE WHEN target_yield_mt > 0 THEN {{hq:y_c * 100|t_c|2}} END AS attain_d
  FROM fy0
),
fact_yield AS (
  SELECT yield_id, date_id, farm_id, crop_id, period_type, area_planted_ha, area_harvested_ha, yield_mt,
         target_yield_mt, CAST(per_ha_d AS DECIMAL(8,3)) AS yield_per_ha,
         CAST(attain_d AS DECIMAL(6,2)) AS attainment_pct, rainfall_mm, avg_temp_c, data_source,
         coalesce(is_verified, false) AS is_verified, notes, created_at AT TIME ZONE 'UTC' AS created_at,
         coalesce(updated_at, created_at) AT TIME ZONE 'UTC' AS updated_at
  FROM fy1
  WHERE yield_mt IS NOT NULL AND period_type IN ('DAILY', 'WEEKLY', 'MONTHLY')
    AND date_id IN (SELECT date_id FROM cal) AND farm_id IN (SELECT farm_id FROM farm)
    AND crop_id IN (SELECT crop_id FROM crop)
    AND (per_ha_d IS NULL OR abs(per_ha_d) < 100000) AND (attain_d IS NULL OR abs(attain_d) < 10000)
),
mv AS (
  SELECT f.yield_id, c.full_date AS report_month, c.year, c.quarter_str, d.farm_code, d.farm_name, d.state,
         cr.crop_name, cr.crop_type, f.area_planted_ha, f.area_harvested_ha, f.yield_mt, f.target_yield_mt,
         f.yield_per_ha, CAST(round(f.attainment_pct, 1) AS DECIMAL(6,1)) AS attainment_pct, f.rainfall_mm,
         f.is_verified,
         CASE WHEN f.attainment_pct >= 95 THEN 'On Track' WHEN f.attainment_pct >= 80 THEN 'At Risk'
              ELSE 'Below Target' END AS performance_flag,
         f.data_source, f.crop_id, f.farm_id, f.date_id
  FROM fact_yield f JOIN cal c ON c.date_id = f.date_id JOIN dfarm d ON d.farm_id = f.farm_id
       JOIN crop cr ON cr.crop_id = f.crop_id
  WHERE f.period_type = 'MONTHLY'
),
fi0 AS (
  SELECT *, {{cents:actual_qty}} AS a_c, {{cents:unit_cost_ngn}} AS c_c, {{cents:planned_qty}} AS p_c
  FROM input_usage
),
fi1 AS (
  SELECT *,
    CASE WHEN actual_qty IS NOT NULL AND unit_cost_ngn IS NOT NULL THEN {{hq:a_c * c_c|10000|2}} END AS cost_d,
    CASE WHEN planned_qty > 0 THEN {{hq:a_c * 100|p_c|2}} END AS util_d
  FROM fi0
),
fact_inputs AS (
  SELECT input_usage_id, date_id, farm_id, crop_id, input_id, planned_qty, actual_qty, unit_cost_ngn,
         CAST(cost_d AS DECIMAL(14,2)) AS total_cost_ngn, CAST(util_d AS DECIMAL(6,2)) AS utilisation_pct,
         created_at AT TIME ZONE 'UTC' AS created_at
  FROM fi1
  WHERE date_id IN (SELECT date_id FROM cal) AND farm_id IN (SELECT farm_id FROM farm)
    AND crop_id IN (SELECT crop_id FROM crop) AND input_id IN (SELECT input_id FROM input_type)
    AND (cost_d IS NULL OR abs(cost_d) < 1000000000000) AND (util_d IS NULL OR abs(util_d) < 10000)
),
ir AS (
  SELECT fi.*, c.full_date, c.year, c.quarter, c.quarter_str, d.farm_code, d.farm_name, d.state, cr.crop_name,
         it.input_code, it.input_name, it.unit, it.category AS input_category
  FROM fact_inputs fi JOIN cal c ON c.date_id = fi.date_id JOIN dfarm d ON d.farm_id = fi.farm_id
       JOIN crop cr ON cr.crop_id = fi.crop_id JOIN input_type it ON it.input_id = fi.input_id
),
