months AS (SELECT CAST(d AS DATE) AS m FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(d)),
expd AS (
  SELECT f.farm_id, f.farm_code, f.farm_name, c.crop_id, c.crop_name, m.m AS report_month,
         CAST(strftime(m.m, '%Y%m%d') AS INTEGER) AS date_id
  FROM dfarm f, crop c, months m
  WHERE f.is_active AND c.crop_name IN ('Oil Palm', 'Maize', 'Cassava')
)
SELECT farm_id, farm_code, farm_name, crop_id, crop_name, report_month
FROM expd e
WHERE NOT EXISTS (SELECT 1 FROM fact_yield f WHERE f.period_type = 'MONTHLY' AND f.farm_id = e.farm_id
                  AND f.crop_id = e.crop_id AND f.date_id = e.date_id)
