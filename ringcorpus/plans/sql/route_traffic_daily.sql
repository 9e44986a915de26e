-- Requests and distinct clients per UTC day, route and response status.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, route, http_status,
       count(*) AS requests, count(DISTINCT client) AS clients
FROM api_requests
GROUP BY ALL
