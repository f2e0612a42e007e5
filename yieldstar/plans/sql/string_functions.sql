pf AS (
  SELECT farm_code, string_agg(DISTINCT crop_name, ', ' ORDER BY crop_name) AS crops_reported, sum(yield_mt) AS y
  FROM mv GROUP BY farm_code
)
SELECT f.farm_id, f.farm_code, f.farm_name, trim(split_part(f.farm_name, ' — ', 1)) AS short_name,
       f.farm_code || ': ' || regexp_replace(trim(f.farm_name), ' +', ' ', 'g') AS label,
       CAST(length(f.farm_name) AS INTEGER) AS name_length, pf.crops_reported,
       format('{:,.0f}', CAST(coalesce(pf.y, 0) AS DOUBLE)) AS total_yield_label
FROM dfarm f LEFT JOIN pf ON pf.farm_code = f.farm_code
