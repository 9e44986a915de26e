-- First delivery of every distinct payload and its number of copies.
SELECT msg_id, shard, msg_offset, msg_ts, copies
FROM (
    SELECT *, count(*) OVER (PARTITION BY value) AS copies,
           row_number() OVER (PARTITION BY value ORDER BY msg_ts, msg_id) AS rn
    FROM html_messages
)
WHERE rn = 1
