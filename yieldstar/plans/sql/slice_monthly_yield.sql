out AS (SELECT * EXCLUDE (crop_id, farm_id, date_id) FROM mv)
SELECT * FROM out
WHERE crop_name IN ('Oil Palm', 'Maize', 'Cassava') AND year BETWEEN 2023 AND 2025 AND is_verified
