-- uses: meter_records
SELECT kafka_timestamp, kafka_partition, kafka_offset, version_no, date_text, time_text, global_active_power,
       global_reactive_power, voltage, coalesce(intensity_double, intensity_int) AS global_intensity,
       sub_metering_1, sub_metering_2, sub_metering_3
FROM meter_records
WHERE starts_with(hex(raw_value), lpad(hex(schema_id), 10, '0'))
