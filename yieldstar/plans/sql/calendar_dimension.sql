-- STANDALONE
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS SMALLINT) AS year, CAST(quarter(d) AS SMALLINT) AS quarter,
       'Q' || CAST(quarter(d) AS VARCHAR) || ' ' || CAST(year(d) AS VARCHAR) AS quarter_str,
       CAST(month(d) AS SMALLINT) AS month_num, strftime(d, '%B') AS month_name,
       CAST(weekofyear(d) AS SMALLINT) AS week_num, CAST(dayofweek(d) AS SMALLINT) AS day_of_week,
       dayofweek(d) IN (0, 6) AS is_weekend
FROM range(TIMESTAMP '2019-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) t(d)
