out AS (SELECT * FROM fact_inputs)
SELECT * FROM out
