SELECT msg_timestamp AS kafka_timestamp, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
       max(msg_timestamp) OVER (
           PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS high_mark,
       greatest((epoch_us(high_mark) - epoch_us(msg_timestamp)) // 1000, 0) AS behind_ms,
       behind_ms > 3600000 AS is_late
FROM table2_messages
