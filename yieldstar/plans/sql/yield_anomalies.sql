r AS (SELECT yield_id, report_month, farm_code, crop_name, farm_name, CAST(yield_per_ha AS DOUBLE) AS v
      FROM mv WHERE yield_per_ha IS NOT NULL),
md AS (SELECT farm_code, crop_name, quantile_disc(v, 0.5) AS median_per_ha, count(*) AS reports_in_series
       FROM r GROUP BY farm_code, crop_name),
d AS (SELECT r.*, md.median_per_ha, md.reports_in_series, abs(r.v - md.median_per_ha) AS dev
      FROM r JOIN md ON md.farm_code = r.farm_code AND md.crop_name = r.crop_name),
ma AS (SELECT farm_code, crop_name, quantile_disc(dev, 0.5) AS mad_per_ha FROM d GROUP BY farm_code, crop_name),
z AS (SELECT d.*, ma.mad_per_ha,
             CASE WHEN ma.mad_per_ha > 0 THEN 0.6745 * (d.v - d.median_per_ha) / ma.mad_per_ha END AS robust_z
      FROM d JOIN ma ON ma.farm_code = d.farm_code AND ma.crop_name = d.crop_name)
SELECT yield_id, report_month, farm_code, crop_name, farm_name, v AS yield_per_ha, median_per_ha, mad_per_ha,
       robust_z, reports_in_series
FROM z WHERE abs(robust_z) > 3.5
