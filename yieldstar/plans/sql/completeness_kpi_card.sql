months AS (SELECT CAST(d AS DATE) AS m FROM range(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) t(d)),
expd AS (
  SELECT f.farm_id, c.crop_id, m.m AS report_month, CAST(strftime(m.m, '%Y%m%d') AS INTEGER) AS date_id
  FROM dfarm f, crop c, months m
  WHERE f.is_active AND c.crop_name IN ('Oil Palm', 'Maize', 'Cassava')
),
mt AS (
  SELECT e.*, f.yield_id
  FROM expd e LEFT JOIN (SELECT * FROM fact_yield WHERE period_type = 'MONTHLY') f
    ON e.farm_id = f.farm_id AND e.crop_id = f.crop_id AND e.date_id = f.date_id
),
q AS (
  SELECT CAST(year(report_month) AS INTEGER) AS year, CAST(quarter(report_month) AS INTEGER) AS quarter,
         count(*) AS expected_records, count(yield_id) AS records_submitted,
         CAST({{hq:count(yield_id) * 100|count(*)|1}} AS DECIMAL(6,1)) AS completeness_pct
  FROM mt GROUP BY 1, 2
)
SELECT q.year, q.quarter, q.expected_records, q.records_submitted, q.completeness_pct,
       CAST(q.completeness_pct - p.completeness_pct AS DECIMAL(6,1)) AS change_pts
FROM q LEFT JOIN q p ON p.year * 4 + p.quarter = q.year * 4 + q.quarter - 1
