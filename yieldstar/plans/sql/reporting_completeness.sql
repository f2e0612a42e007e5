months AS (SELECT CAST(d AS DATE) AS m FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(d)),
expd AS (
  SELECT f.farm_id, f.farm_code, f.farm_name, c.crop_id, c.crop_name, m.m AS report_month,
         CAST(strftime(m.m, '%Y%m%d') AS INTEGER) AS date_id
  FROM dfarm f, crop c, months m
  WHERE f.is_active AND c.crop_name IN ('Oil Palm', 'Maize', 'Cassava')
),
mt AS (
  SELECT e.*, f.yield_id, f.is_verified, f.yield_mt
  FROM expd e LEFT JOIN (SELECT * FROM fact_yield WHERE period_type = 'MONTHLY') f
    ON e.farm_id = f.farm_id AND e.crop_id = f.crop_id AND e.date_id = f.date_id
)
SELECT farm_name, crop_name, count(*) AS expected_records, count(yield_id) AS records_submitted,
       count(*) - count(yield_id) AS missing_records,
       CAST({{hq:count(yield_id) * 100|count(*)|1}} AS DECIMAL(6,1)) AS completeness_pct,
       count(*) FILTER (WHERE yield_id IS NOT NULL AND is_verified) AS verified_records,
       count(*) FILTER (WHERE yield_id IS NOT NULL AND yield_mt < 0) AS negative_yield_flags
FROM mt GROUP BY farm_name, crop_name
