-- uses: user_events
SELECT * EXCLUDE (place) FROM user_events
QUALIFY row_number() OVER (PARTITION BY user_id, event_timestamp ORDER BY place DESC) = 1
