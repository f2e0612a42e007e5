out AS (SELECT * FROM fact_yield)
SELECT * FROM out
