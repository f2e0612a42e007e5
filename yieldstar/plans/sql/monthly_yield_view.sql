out AS (SELECT * EXCLUDE (crop_id, farm_id, date_id) FROM mv)
SELECT * FROM out
