-- uses: user_pairs
SELECT * EXCLUDE (event_timestamp, event_place, update_place) FROM user_pairs
QUALIFY row_number() OVER (PARTITION BY table2_user_id ORDER BY event_place DESC, update_place DESC) = 1
