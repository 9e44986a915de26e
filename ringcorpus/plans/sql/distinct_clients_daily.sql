-- Exact distinct clients per UTC day and route (the job estimates them).
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, route, count(DISTINCT client) AS clients
FROM api_requests
GROUP BY ALL
