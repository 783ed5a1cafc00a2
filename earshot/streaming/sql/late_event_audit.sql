-- uses: scored_messages
SELECT
    message_partition, message_offset, event_id, event_timestamp, window_end,
    max(event_timestamp) OVER (
        ORDER BY epoch_us(broker_timestamp) // 60000000
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - INTERVAL 10 MINUTE AS watermark,
    (epoch_us(broker_timestamp) - epoch_us(event_timestamp)) / 1e6 AS delay_seconds
FROM scored_messages
WHERE is_valid_event
QUALIFY window_end <= watermark
