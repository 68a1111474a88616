WITH placed AS (
    SELECT
        msg_partition,
        msg_offset,
        coalesce(octet_length(msg_value), 0) AS size,
        msg_offset - lag(msg_offset) OVER in_order - 1 AS skipped,
        epoch_us(max(msg_time) OVER in_order) - epoch_us(msg_time) AS lateness
    FROM topic_messages
    WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
)
SELECT
    msg_partition,
    count(*) AS n_messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    count(*) FILTER (skipped > 0) AS n_gaps,
    coalesce(sum(skipped), 0)::BIGINT AS n_missing,
    count(*) FILTER (lateness > 0) AS n_late,
    max(lateness) AS max_late_micros,
    sum(size)::BIGINT AS n_bytes,
    max(size) AS max_bytes
FROM placed
GROUP BY msg_partition
