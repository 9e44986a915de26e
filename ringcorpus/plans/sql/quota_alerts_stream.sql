-- Minutes in which a client sent a limited route more than 60 requests.
WITH w AS (
    SELECT client, route, to_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60) AS window_start
    FROM api_requests WHERE route IN ('/fighters', '/fighter', '/search', '/qa')
)
SELECT client, route, window_start, count(*) AS requests, count(*) - 60 AS excess
FROM w
GROUP BY client, route, window_start
HAVING count(*) > 60
