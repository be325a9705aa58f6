-- uses: user_updates
WITH counted AS (
    SELECT * FROM user_updates QUALIFY row_number() OVER (PARTITION BY user_id, kafka_timestamp ORDER BY place DESC) = 1
), starts AS (
    SELECT * FROM counted QUALIFY feature1 IS DISTINCT FROM lag(feature1) OVER (PARTITION BY user_id ORDER BY place)
)
SELECT user_id, row_number() OVER history AS version_no, feature1, kafka_timestamp AS valid_from,
       lead(kafka_timestamp) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY user_id ORDER BY place)
