-- Per UTC day, the ten clients most over the per-minute limit.
WITH w AS (
    SELECT client, route, to_timestamp(CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) * 60) AS window_start,
           count(*) AS requests, greatest(count(*) - 60, 0) AS excess
    FROM api_requests WHERE route IN ('/fighters', '/fighter', '/search', '/qa')
    GROUP BY client, route, 3
), per AS (
    SELECT CAST(timezone('UTC', window_start) AS DATE) AS day, client,
           CAST(sum(excess) AS BIGINT) AS excess,
           count(*) FILTER (WHERE excess > 0) AS windows_over,
           CAST(sum(requests) AS BIGINT) AS requests
    FROM w GROUP BY ALL HAVING sum(excess) > 0
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY excess DESC, client) AS INTEGER) AS rank,
       client, excess, windows_over, requests
FROM per
QUALIFY rank <= 10
