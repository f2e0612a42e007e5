out AS (SELECT * FROM dfarm)
SELECT * FROM out
