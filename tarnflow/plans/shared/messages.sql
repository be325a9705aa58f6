-- All recorded messages. `place` sorts in message order.
SELECT topic, table_name,
       msg_timestamp AS kafka_timestamp, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
       msg_key AS kafka_key, msg_value AS raw_value,
       (msg_timestamp, msg_partition, msg_offset) AS place
FROM (
    SELECT 'posts' AS topic, 'post_messages' AS table_name, * FROM post_messages
    UNION ALL SELECT 'comments', 'comment_messages', * FROM comment_messages
    UNION ALL SELECT 'table1', 'table1_messages', * FROM table1_messages
    UNION ALL SELECT 'table2', 'table2_messages', * FROM table2_messages
    UNION ALL SELECT 'joined-tables', 'joined_messages', * FROM joined_messages
    UNION ALL SELECT 'power-consumption', 'meter_messages', * FROM meter_messages
)
