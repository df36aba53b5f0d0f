-- uses: feed_hours
SELECT * EXCLUDE (response_id, feed, fetched_at, position), fetched_at FROM feed_hours
WHERE feed = 'forecast' AND fetched_at <= TIMESTAMP '2026-01-11 06:00:00'
QUALIFY row_number() OVER (
    PARTITION BY airport_iata, weather_timestamp ORDER BY fetched_at DESC, response_id DESC, position) = 1
