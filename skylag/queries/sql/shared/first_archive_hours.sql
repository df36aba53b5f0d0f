-- uses: archive_hours
SELECT * EXCLUDE (position) FROM archive_hours
QUALIFY row_number() OVER (PARTITION BY airport_iata, weather_timestamp ORDER BY response_id, position) = 1
