-- uses: user_records
SELECT kafka_partition AS source_partition, kafka_offset AS source_offset, kafka_timestamp,
       lpad(hex(user_id::BIGINT & 4294967295), 8, '0') AS key_hex, hex(raw_value) AS value_hex
FROM user_records
WHERE topic = 'table2'
