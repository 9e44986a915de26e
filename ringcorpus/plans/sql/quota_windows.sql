-- Requests per client, limited route and epoch-aligned minute, with the excess over 60.
WITH w AS (
    SELECT client, route, to_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60) AS window_start
    FROM api_requests WHERE route IN ('/fighters', '/fighter', '/search', '/qa')
)
SELECT client, route, window_start, window_start + INTERVAL 1 MINUTE AS window_end,
       count(*) AS requests, greatest(count(*) - 60, 0) AS excess
FROM w
GROUP BY client, route, window_start
