SELECT * FROM meter_archive
WHERE global_active_power IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reading_date, global_active_power
    ORDER BY global_reactive_power DESC, kafka_timestamp DESC, reading_time DESC, voltage DESC,
             global_intensity DESC, sub_metering_1 DESC, sub_metering_2 DESC, sub_metering_3 DESC
) = 1
