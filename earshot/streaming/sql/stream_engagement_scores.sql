-- uses: scored_messages
SELECT message_partition, message_offset, event_id, engagement_score FROM scored_messages
