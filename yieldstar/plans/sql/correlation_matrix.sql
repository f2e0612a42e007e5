-- prefix: _observations
cols AS (SELECT * FROM (VALUES (1, 'yield_mt'), (2, 'fertilizer_kg_ha'), (3, 'labour_mandays_ha'),
                               (4, 'rainfall_mm'), (5, 'area_planted_ha')) t(i, name)),
l AS (
  SELECT row_number() OVER () AS rid, yield_mt, fertilizer_kg_ha, labour_mandays_ha, rainfall_mm,
         CAST(area_planted_ha AS DOUBLE) AS area_planted_ha
  FROM o
),
u AS (
  UNPIVOT l ON yield_mt, fertilizer_kg_ha, labour_mandays_ha, rainfall_mm, area_planted_ha
  INTO NAME name VALUE v
),
p AS (
  SELECT a.name AS x, b.name AS y, count(*) AS pairs, var_pop(a.v) AS vx, var_pop(b.v) AS vy,
         corr(b.v, a.v) AS r
  FROM u a JOIN u b ON a.rid = b.rid GROUP BY a.name, b.name
),
full_grid AS (SELECT a.name AS x, b.name AS y FROM cols a, cols b)
SELECT g.x, g.y, CAST(coalesce(p.pairs, 0) AS BIGINT) AS pairs,
       CASE WHEN p.pairs >= 2 AND p.vx > 0 AND p.vy > 0 THEN
            CASE WHEN g.x = g.y THEN 1.0 ELSE {{even:p.r|3}} END END AS r
FROM full_grid g LEFT JOIN p ON p.x = g.x AND p.y = g.y
