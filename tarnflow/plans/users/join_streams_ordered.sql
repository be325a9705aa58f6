-- uses: user_pairs
SELECT * EXCLUDE (event_timestamp, event_place, update_place) FROM user_pairs
