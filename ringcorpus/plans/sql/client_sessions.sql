-- Per-client sessions: a new session after 30 minutes or more without a request.
WITH ordered AS (
    SELECT client, ts, req_id, route,
           lag(ts) OVER (PARTITION BY client ORDER BY ts, req_id) AS prev_ts
    FROM api_requests
), marked AS (
    SELECT *,
           CASE WHEN prev_ts IS NULL OR epoch_us(ts) - epoch_us(prev_ts) >= 1800000000 THEN 1 ELSE 0 END AS s
    FROM ordered
), numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY client ORDER BY ts, req_id ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT client, CAST(session AS INTEGER) AS session,
       min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE route IN ('/search', '/qa')) AS searches,
       count(DISTINCT route) AS routes,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s
FROM numbered
GROUP BY client, session
