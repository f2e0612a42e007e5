corr_ids AS (SELECT yield_id FROM (SELECT DISTINCT * FROM yield_report) GROUP BY yield_id HAVING count(*) > 1),
r AS (
  SELECT farm_id, count(*) AS reports, count(DISTINCT yield_id) AS distinct_reports,
         count(DISTINCT yield_id) FILTER (WHERE yield_id IN (SELECT yield_id FROM corr_ids)) AS corrected_ids,
         count(*) FILTER (WHERE length(CAST(date_id AS VARCHAR)) = 8
                            AND (created_at AT TIME ZONE 'UTC') > CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) + INTERVAL 30 DAY) AS late_reports,
         count(*) FILTER (WHERE is_verified IS NOT TRUE) AS unverified_reports,
         count(*) FILTER (WHERE yield_mt < 0) AS negative_yields
  FROM yield_report GROUP BY farm_id
),
ids AS (SELECT farm_id FROM r UNION SELECT farm_id FROM farm)
SELECT i.farm_id, coalesce(reports, 0) AS reports, coalesce(distinct_reports, 0) AS distinct_reports,
       coalesce(corrected_ids, 0) AS corrected_ids, coalesce(late_reports, 0) AS late_reports,
       coalesce(unverified_reports, 0) AS unverified_reports, coalesce(negative_yields, 0) AS negative_yields,
       i.farm_id IN (SELECT farm_id FROM farm) AS known_farm
FROM ids i LEFT JOIN r ON r.farm_id = i.farm_id
