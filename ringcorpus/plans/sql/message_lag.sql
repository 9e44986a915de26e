-- Per shard: offsets, out-of-order deliveries, redeliveries and the largest backward gap.
WITH m AS (
    SELECT shard, msg_offset, msg_ts,
           max(msg_ts) OVER (PARTITION BY shard ORDER BY msg_offset, msg_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
           row_number() OVER (PARTITION BY value ORDER BY msg_ts, msg_id) AS nth
    FROM html_messages
)
SELECT shard, count(*) AS messages, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) FILTER (WHERE msg_ts < prev_max) AS out_of_order,
       count(*) FILTER (WHERE nth > 1) AS redelivered,
       coalesce(max(epoch_us(prev_max) - epoch_us(msg_ts)) FILTER (WHERE msg_ts < prev_max) / 1e6, 0.0) AS max_delay_s
FROM m
GROUP BY shard
