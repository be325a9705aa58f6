-- uses: avro_records
SELECT raw_value, schema_id, version_no, is_latest, kafka_timestamp, kafka_partition, kafka_offset,
       texts['Date'] AS date_text, texts['Time'] AS time_text,
       doubles['Global_active_power'] AS global_active_power,
       doubles['Global_reactive_power'] AS global_reactive_power,
       doubles['Voltage'] AS voltage,
       doubles['Global_intensity'] AS intensity_double, integers['Global_intensity']::INT AS intensity_int,
       doubles['Sub_metering_1'] AS sub_metering_1,
       doubles['Sub_metering_2'] AS sub_metering_2,
       doubles['Sub_metering_3'] AS sub_metering_3
FROM avro_records
WHERE topic = 'power-consumption'
