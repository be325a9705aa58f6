-- uses: meter_records
SELECT msg_timestamp AS kafka_timestamp, msg_partition AS kafka_partition, msg_offset AS kafka_offset,
       schema_id IS NOT NULL AS is_readable, date_text, time_text, global_active_power, global_reactive_power,
       voltage, intensity_double, intensity_int, sub_metering_1, sub_metering_2, sub_metering_3
FROM meter_messages
LEFT JOIN meter_records ON is_latest AND msg_partition = kafka_partition AND msg_offset = kafka_offset
