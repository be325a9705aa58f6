-- uses: meter_records
SELECT kafka_timestamp,
       CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(date_text, '%d/%m/%Y')::DATE::TEXT END AS reading_date,
       time_text AS reading_time, global_active_power, global_reactive_power, voltage,
       coalesce(intensity_double, intensity_int) AS global_intensity, sub_metering_1, sub_metering_2, sub_metering_3
FROM meter_records
WHERE is_latest
