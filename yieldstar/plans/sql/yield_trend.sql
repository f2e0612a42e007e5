w AS (
  SELECT report_month, farm_name, crop_name, yield_mt,
         lag(yield_mt) OVER s AS prev,
         avg(CAST(yield_mt AS DOUBLE)) OVER (s ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_avg,
         sum(yield_mt) OVER (PARTITION BY farm_name, crop_name, year(report_month) ORDER BY report_month
                             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ytd
  FROM mv WINDOW s AS (PARTITION BY farm_name, crop_name ORDER BY report_month, yield_mt, yield_id)
)
SELECT report_month, farm_name, crop_name, yield_mt, prev AS prev_month_yield,
       CAST(CASE WHEN prev <> 0 THEN {{hq:({{cents:yield_mt}} - {{cents:prev}}) * 100|{{cents:prev}}|2}} END AS DECIMAL(20,2)) AS mom_change_pct,
       rolling_3m_avg, CAST(ytd AS DECIMAL(22,2)) AS ytd_yield_mt
FROM w
