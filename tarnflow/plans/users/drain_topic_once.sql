-- uses: user_updates
SELECT * EXCLUDE (place) FROM user_updates
