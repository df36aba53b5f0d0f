-- uses: feed_hours
SELECT * EXCLUDE (response_id, feed, fetched_at, position), response_id, fetched_at FROM feed_hours
WHERE feed = 'forecast'
QUALIFY row_number() OVER (
    PARTITION BY airport_iata, weather_timestamp ORDER BY fetched_at DESC, response_id DESC, position) = 1
