-- uses: join_stream_static
SELECT * EXCLUDE (kafka_partition, kafka_offset) FROM join_stream_static
QUALIFY row_number() OVER (
    PARTITION BY table2_user_id ORDER BY table2_kafka_timestamp DESC, kafka_partition DESC, kafka_offset DESC
) = 1
