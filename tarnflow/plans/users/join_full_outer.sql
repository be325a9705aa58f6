-- uses: user_events, user_updates
SELECT u.event_timestamp AS event_timestamp1, e.event_timestamp AS event_timestamp2, user_id, feature1, feature2
FROM user_updates u FULL JOIN user_events e USING (user_id)
